-- uses: counted=kept_deliveries, scored
SELECT hour_start, len(latencies) AS alerts,
       latencies[(len(latencies) * 50 + 99) // 100] AS p50_ms,
       latencies[(len(latencies) * 95 + 99) // 100] AS p95_ms, latencies[-1] AS max_ms
FROM (
    SELECT epoch_ms(api_ingest_ts // 3600000 * 3600000) AS hour_start,
           list_sort(list(greatest(arrived_ms, fired_ms) - api_ingest_ts)) AS latencies
    FROM (
        SELECT *, (SELECT min(d.arrived_ms) FROM deliveries d
                   WHERE d.api_ingest_ts >= s.window_ms + 65000) AS fired_ms
        FROM scored s WHERE is_anomaly
    )
    WHERE fired_ms IS NOT NULL
    GROUP BY ALL
)
