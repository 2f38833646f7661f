-- Runs of equal readings in the order of unique_rows(customer_id, device_id, position, reading).
SELECT *,
       row_number() OVER (PARTITION BY customer_id, device_id, reading, run ORDER BY position)
           AS run_position
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id, device_id ORDER BY position)
               - row_number() OVER (PARTITION BY customer_id, device_id, reading ORDER BY position)
               AS run
    FROM unique_rows
)
