-- uses: deliveries
SELECT position, [ttl::VARCHAR, customer_id, device_id] AS device, arrived_ms AS at_ms, uuid, ts,
       ttl * 60000 AS memory_ms
FROM (SELECT *, unnest([1, 5, 10, 30, 60]) AS ttl FROM deliveries)
