-- Each delivery as the single job gets it, at an even position, and as its tier's job does.
-- uses: tiered_deliveries
SELECT 2 * position + unnest([0, 1]) AS position,
       [unnest(['single', tier]), customer_id, device_id] AS device,
       arrived_ms AS at_ms, uuid, ts, 600000 AS memory_ms
FROM tiered_deliveries
