SELECT DISTINCT report_id, topic, partition_no, started_at, next_offset
FROM checkpoint_reports
WHERE outcome = 'completed' AND next_offset IS NOT NULL
