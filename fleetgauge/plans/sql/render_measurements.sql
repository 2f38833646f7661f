SELECT delivery_id, device_id || '@' || customer_id AS device_key,
       epoch_ms(api_ingest_ts) AS event_time,
       printf('Measurement{uuid=%s, key=%s, ts=%d, apiIngestTs=%d, reading=%.1f}',
              uuid, device_key, ts, api_ingest_ts, round(reading, 1)) AS line
FROM measurements
