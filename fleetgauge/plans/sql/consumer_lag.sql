-- uses: commits
SELECT *,
       coalesce(lag_offsets > lag(lag_offsets, 1) OVER w
                AND lag(lag_offsets, 1) OVER w > lag(lag_offsets, 2) OVER w
                AND lag(lag_offsets, 2) OVER w > lag(lag_offsets, 3) OVER w, false) AS rising
FROM (
    SELECT report_id, topic, partition_no, epoch_ms(epoch_ms(started_at)) AS started_at, end_offset,
           greatest(end_offset - next_offset, 0) AS lag_offsets
    FROM (
        SELECT *, (SELECT max(offset_no) + 1 FROM topic_records r
                   WHERE r.topic = c.topic AND r.partition_no = c.partition_no
                     AND appended_at <= c.started_at) AS end_offset
        FROM commits c
    )
)
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY started_at, report_id)
