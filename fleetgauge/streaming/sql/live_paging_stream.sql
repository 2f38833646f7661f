-- uses: dedup_hit_rate, dead_letter_rate_alerts, checkpoint_health, consumer_lag
SELECT signal, topic, partition_no, checked_at, report_id, if(bad, 'page', 'resolve') AS action,
       metric
FROM (
    SELECT 'lag', topic, partition_no, started_at, report_id, rising, lag_offsets::DOUBLE
    FROM consumer_lag
    UNION ALL
    SELECT 'duplicates', 'measurements-' || tier, NULL, window_start + INTERVAL 10 MINUTE, NULL,
           page, hit_rate
    FROM dedup_hit_rate
    UNION ALL
    SELECT 'dead_letters', topic, NULL, window_start + INTERVAL 10 MINUTE, NULL, page,
           dead_letter_rate
    FROM dead_letter_rate_alerts
    UNION ALL
    SELECT 'checkpoints', topic, NULL, window_start + INTERVAL 30 MINUTE, NULL, page, success_rate
    FROM checkpoint_health
) checks(signal, topic, partition_no, checked_at, report_id, bad, metric)
QUALIFY bad <> lag(bad, 1, false)
    OVER (PARTITION BY signal, topic, partition_no ORDER BY checked_at, report_id)
