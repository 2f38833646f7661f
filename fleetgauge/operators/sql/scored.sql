-- The sigma test over counted(customer_id, device_id, window_ms, reading, ts).
SELECT *,
       abs(reading - mean) / nullif(stddev, 0) AS z,
       coalesce(round(z, 6) > 3, false) AS is_anomaly,
       epoch_ms(window_ms) AS window_start,
       printf('Device %s@%s, measurement %.1f C, time %d',
              device_id, customer_id, round(reading, 1), ts) AS message
FROM (
    SELECT *,
           count(*) OVER w AS n,
           avg(reading) OVER w AS mean,
           if(min(reading) OVER w = max(reading) OVER w, 0, stddev_pop(reading) OVER w) AS stddev
    FROM counted
    WINDOW w AS (PARTITION BY customer_id, device_id, window_ms)
)
