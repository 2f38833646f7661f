-- uses: first_deliveries
SELECT arg_min(delivery_id, nth) AS first_delivery_id, customer_id, device_id, reading,
       count(*) AS run_length, epoch_ms(min(api_ingest_ts)) AS started_at,
       epoch_ms(max(api_ingest_ts)) AS ended_at, bool_or(nth = readings) AS ongoing
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id, device_id) AS readings,
           row_number() OVER (PARTITION BY customer_id, device_id
                              ORDER BY api_ingest_ts, delivery_id) AS nth,
           row_number() OVER (PARTITION BY customer_id, device_id, reading
                              ORDER BY api_ingest_ts, delivery_id) AS nth_alike
    FROM first_deliveries
)
GROUP BY customer_id, device_id, reading, nth - nth_alike
HAVING count(*) >= 10
