-- uses: unique_rows=kept_deliveries, repeats
SELECT delivery_id, customer_id, device_id, if(run_position = 10, 'stuck', 'recovered') AS alert,
       lag(reading) OVER w AS stuck_reading,
       if(run_position = 10, 10, lag(run_position) OVER w) AS run_length
FROM repeats
WINDOW w AS (PARTITION BY customer_id, device_id ORDER BY position)
QUALIFY run_position IN (1, 10) AND run_length >= 10
