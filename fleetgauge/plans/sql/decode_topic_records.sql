-- uses: messages
SELECT * FROM (
    SELECT topic, partition_no, offset_no, schema_version, customer_id, device_id, uuid, ts,
           api_ingest_ts, if(schema_version = 3, val, reading) AS reading,
           device_type, unit, firmware, battery
    FROM messages
)
WHERE customer_id IS NOT NULL AND device_id IS NOT NULL AND uuid <> ''
  AND ts IS NOT NULL AND api_ingest_ts IS NOT NULL AND reading IS NOT NULL
