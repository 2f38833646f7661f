-- uses: first_deliveries
SELECT customer_id, device_id, count(*) AS n, median(skew) AS median_skew_ms,
       min(skew) AS min_skew_ms, max(skew) AS max_skew_ms,
       count(*) FILTER (ts < previous) AS backward_steps,
       count(*) - count(DISTINCT ts) AS repeated_ts
FROM (
    SELECT *, (ts::HUGEINT - api_ingest_ts)::DOUBLE AS skew,
           lag(ts) OVER (PARTITION BY customer_id, device_id ORDER BY api_ingest_ts, ts) AS previous
    FROM first_deliveries
)
GROUP BY ALL
