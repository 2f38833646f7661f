SELECT position, [customer_id, device_id] AS device, api_ingest_ts AS at_ms,
       request_id::VARCHAR AS uuid, ts, 600000 AS memory_ms
FROM passing
