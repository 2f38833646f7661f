-- uses: kept_deliveries
SELECT delivery_id, uuid, customer_id, device_id, ts, api_ingest_ts, reading,
       epoch_ms(arrived_ms) AS arrived_at
FROM kept_deliveries
