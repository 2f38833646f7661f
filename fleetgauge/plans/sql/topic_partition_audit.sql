SELECT topic, partition_no, count(*) AS records, sum(reads - 1)::BIGINT AS rereads,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) FILTER (skipped > 0) AS gaps, sum(skipped)::BIGINT AS missing,
       max(skipped) AS largest_gap,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM (
    SELECT topic, partition_no, offset_no, count(*) AS reads,
           coalesce(offset_no - 1 - lag(offset_no)
               OVER (PARTITION BY topic, partition_no ORDER BY offset_no), 0) AS skipped
    FROM topic_records GROUP BY topic, partition_no, offset_no
)
GROUP BY topic, partition_no
