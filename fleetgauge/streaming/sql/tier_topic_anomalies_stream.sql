-- uses: arrivals=message_arrivals, verdicts
SELECT topic, partition_no, offset_no, customer_id, device_id, epoch_ms(window_ms) AS window_start,
       reading, abs(reading - avg(reading) OVER w) / stddev_pop(reading) OVER w AS z
FROM (
    SELECT *, max(api_ingest_ts) OVER (PARTITION BY topic ORDER BY position) AS mark
    FROM messages WHERE reason IS NULL
) JOIN verdicts USING (position)
WHERE verdict = 'kept' AND mark < window_ms + 75000
WINDOW w AS (PARTITION BY topic, customer_id, device_id, window_ms)
QUALIFY min(reading) OVER w < max(reading) OVER w AND round(z, 6) > 3
