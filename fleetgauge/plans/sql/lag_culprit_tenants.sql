-- uses: commits
WITH waiting AS (
    SELECT DISTINCT topic, partition_no, report_id, started_at, offset_no,
           nullif(regexp_extract(msg_key, '@([^@]*)$', 1), '') AS customer_id
    FROM commits JOIN topic_records USING (topic, partition_no)
    WHERE offset_no >= next_offset AND appended_at <= started_at
),
worst AS (
    SELECT report_id, count(*) AS backlog
    FROM waiting GROUP BY topic, partition_no, report_id, started_at
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no
                               ORDER BY count(*) DESC, started_at, report_id) = 1
)
SELECT topic, partition_no,
       (row_number() OVER (PARTITION BY report_id ORDER BY count(*) DESC, customer_id))::INT AS place,
       report_id, customer_id, count(*) AS records, backlog
FROM waiting JOIN worst USING (report_id)
WHERE customer_id IS NOT NULL
GROUP BY topic, partition_no, report_id, customer_id, backlog
QUALIFY place <= 3
