-- uses: deliveries
SELECT position, [customer_id, device_id] AS device, arrived_ms AS at_ms, uuid, ts,
       600000 AS memory_ms
FROM deliveries
