WITH halves AS (
    SELECT topic, epoch_ms(epoch_ms(started_at) // 1800000 * 1800000) AS window_start,
           count(*) AS attempts, count(*) FILTER (outcome <> 'completed') AS failures,
           avg((outcome = 'completed')::INT) AS success_rate,
           avg(duration_ms) FILTER (outcome = 'completed') AS mean_duration_ms,
           max(state_bytes) FILTER (outcome = 'completed') AS max_state_bytes
    FROM (SELECT DISTINCT * FROM checkpoint_reports)
    GROUP BY ALL
)
SELECT h.*,
       5 * h.failures > h.attempts OR coalesce(h.mean_duration_ms > 2 * b.mean_duration_ms, false)
           AS page
FROM halves h
LEFT JOIN halves b ON b.topic = h.topic AND b.window_start = h.window_start - INTERVAL 30 MINUTE
