-- The two-key rule, row by row, over arrivals(position, device, at_ms, uuid, ts, memory_ms).
WITH RECURSIVE contested AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY position) AS step
    FROM (
        SELECT * FROM arrivals
        QUALIFY count(*) OVER (PARTITION BY device, uuid) > 1
             OR count(*) OVER (PARTITION BY device, ts) > 1
    )
),
walk(device, step, position, same_uuid, same_ts, remembered) AS (
    SELECT DISTINCT device, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT,
           []::STRUCT(nth BIGINT, uuid VARCHAR, ts BIGINT, until_ms BIGINT)[]
    FROM contested
    UNION ALL
    SELECT device, step, position, same_uuid, same_ts,
           if(same_uuid IS NULL AND same_ts IS NULL,
              list_append(live, {nth: position, uuid: uuid, ts: ts, until_ms: at_ms + memory_ms}),
              live)
    FROM (
        SELECT *,
               list_filter(live, lambda r: r.uuid = uuid)[1].nth AS same_uuid,
               list_filter(live, lambda r: r.ts = ts)[1].nth AS same_ts
        FROM (
            SELECT c.*, list_filter(w.remembered, lambda r: r.until_ms > c.at_ms) AS live
            FROM walk w JOIN contested c ON c.device = w.device AND c.step = w.step + 1
        )
    )
)
SELECT a.position, a.device,
       CASE WHEN same_uuid IS NOT NULL THEN 'dup_uuid'
            WHEN same_ts IS NOT NULL THEN 'dup_ts'
            ELSE 'kept' END AS verdict,
       coalesce(same_uuid, same_ts) AS original
FROM arrivals a LEFT JOIN walk w ON w.position = a.position AND w.device = a.device
