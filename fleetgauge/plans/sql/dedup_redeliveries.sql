SELECT customer_id, device_id, uuid, delivery_id, ts, api_ingest_ts, reading,
       count(*) OVER copies AS deliveries
FROM measurements
WINDOW copies AS (PARTITION BY customer_id, device_id, uuid)
QUALIFY row_number() OVER (copies ORDER BY arrived_at, delivery_id) = 1
