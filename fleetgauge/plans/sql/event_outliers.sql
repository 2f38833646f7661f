SELECT event_id, event_type, ts::DATE AS event_day, value AS reading, count(*) OVER w AS n,
       abs(value - avg(value) OVER w) / stddev_pop(value) OVER w AS z
FROM (
    SELECT DISTINCT event_id, event_type, ts, value FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
)
WINDOW w AS (PARTITION BY event_type, ts::DATE)
QUALIFY min(value) OVER w < max(value) OVER w AND round(z, 6) > 3
