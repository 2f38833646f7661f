-- uses: kept_deliveries
SELECT * REPLACE (api_ingest_ts // 30000 * 30000 - unnest([0, 30000]) AS window_ms)
FROM kept_deliveries
