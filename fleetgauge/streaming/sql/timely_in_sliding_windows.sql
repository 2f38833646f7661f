-- uses: deliveries_in_sliding_windows
SELECT * FROM deliveries_in_sliding_windows
WHERE coalesce(behind_ms + api_ingest_ts // 60000 * 60000 - window_ms < 15000, true)
