WITH runs AS (
    SELECT topic, partition_no, min(epoch_ms(started_at)) AS up, max(epoch_ms(started_at)) AS down
    FROM checkpoint_reports GROUP BY topic, partition_no, run_id
),
edges AS (
    SELECT *, sum(change) OVER w AS running, lead(at_ms) OVER w - at_ms AS lasts_ms
    FROM (SELECT *, unnest([up, down]) AS at_ms, unnest([1, -1]) AS change FROM runs)
    WINDOW w AS (PARTITION BY topic, partition_no ORDER BY at_ms)
)
SELECT topic, partition_no, count(*) // 2 - 1 AS restarts,
       coalesce(sum(lasts_ms) FILTER (running > 0), 0)::BIGINT AS uptime_ms,
       uptime_ms / (SELECT nullif(max(down) - min(up), 0) FROM runs) AS uptime_share,
       epoch_ms(max(at_ms)) AS last_seen
FROM edges
GROUP BY topic, partition_no
