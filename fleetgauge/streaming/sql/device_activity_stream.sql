SELECT customer_id, device_id, epoch_ms(min(api_ingest_ts)) AS started_at,
       epoch_ms(max(api_ingest_ts)) AS ended_at, count(DISTINCT uuid) AS readings
FROM (
    SELECT *, count(*) FILTER (silence_ms >= 15000)
                  OVER (PARTITION BY customer_id, device_id ORDER BY api_ingest_ts) AS stretch
    FROM (
        SELECT *, api_ingest_ts - lag(api_ingest_ts)
                      OVER (PARTITION BY customer_id, device_id ORDER BY api_ingest_ts) AS silence_ms
        FROM measurements
    )
)
GROUP BY customer_id, device_id, stretch
