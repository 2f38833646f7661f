-- uses: commits
SELECT DISTINCT topic, partition_no, offset_no, resume_offset, msg_key, msg_value
FROM topic_records LEFT JOIN (
    SELECT topic, partition_no, arg_max(next_offset, (started_at, report_id)) AS resume_offset
    FROM commits GROUP BY ALL
) USING (topic, partition_no)
WHERE resume_offset IS NULL OR offset_no >= resume_offset
