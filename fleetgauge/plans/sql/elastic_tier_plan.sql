WITH loads AS (
    SELECT epoch_ms(api_ingest_ts // 3600000 * 3600000) AS hour_start, customer_id,
           count(*) AS deliveries
    FROM measurements GROUP BY ALL
),
slots AS (
    SELECT *,
           (sum(deliveries) OVER (PARTITION BY hour_start ORDER BY deliveries DESC, customer_id)
               - deliveries)
           // (SELECT (max(sent) + 7) // 8
               FROM (SELECT sum(deliveries) AS sent FROM loads GROUP BY hour_start)) AS slot
    FROM loads
)
SELECT hour_start, customer_id, deliveries,
       (dense_rank() OVER (PARTITION BY hour_start ORDER BY slot))::INT AS tier_no,
       (count(DISTINCT slot) OVER (PARTITION BY hour_start))::INT AS tiers_in_use
FROM slots
