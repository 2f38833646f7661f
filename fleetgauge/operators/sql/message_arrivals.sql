-- uses: messages
SELECT position, [topic, customer_id, device_id] AS device, appended_ms AS at_ms, uuid, ts,
       600000 AS memory_ms
FROM messages WHERE reason IS NULL
