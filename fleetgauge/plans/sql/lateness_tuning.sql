-- uses: first_deliveries
SELECT bound_seconds,
       count(delivery_id) FILTER (coalesce(behind_ms < bound_seconds * 1000, true)) AS on_time,
       count(*) FILTER (behind_ms - bound_seconds * 1000 BETWEEN 0 AND 9999) AS refired,
       count(*) FILTER (behind_ms - bound_seconds * 1000 >= 10000) AS dropped
FROM (SELECT unnest([0, 5, 15, 30, 60, 300]) AS bound_seconds) LEFT JOIN first_deliveries ON true
GROUP BY bound_seconds
