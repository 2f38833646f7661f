-- uses: first_deliveries
SELECT customer_id, device_id, uuid, ts, api_ingest_ts, reading,
       epoch_ms(api_ingest_ts // 3600000 * 3600000) AS ingest_hour
FROM first_deliveries
QUALIFY ingest_hour >= max(ingest_hour) OVER () - INTERVAL 2 HOUR
