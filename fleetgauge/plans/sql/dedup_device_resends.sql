SELECT customer_id, device_id, ts, delivery_id, uuid, reading,
       count(DISTINCT uuid) OVER copies AS sends,
       min(reading) OVER copies <> max(reading) OVER copies AS conflicting
FROM measurements
WINDOW copies AS (PARTITION BY customer_id, device_id, ts)
QUALIFY row_number() OVER (copies ORDER BY arrived_at, delivery_id) = 1
