-- uses: arrivals=arrivals_per_memory_length, verdicts
SELECT ttl_minutes, count(*) FILTER (verdict = 'kept') AS kept,
       count(*) FILTER (verdict <> 'kept') AS dropped,
       kept - count(DISTINCT (device, uuid)) FILTER (verdict = 'kept') AS escaped
FROM (SELECT unnest([1, 5, 10, 30, 60]) AS ttl_minutes)
LEFT JOIN (verdicts JOIN deliveries USING (position)) ON device[1]::INT = ttl_minutes
GROUP BY ttl_minutes
