-- uses: first_deliveries
WITH RECURSIVE passes AS (
    SELECT delivery_id, customer_id, device_id, window_ms, reading,
           0 AS clip_round, 0::DOUBLE AS z, true AS changed
    FROM first_deliveries
    UNION ALL
    SELECT *, bool_or(round(z, 6) > 3) OVER (PARTITION BY customer_id, device_id, window_ms)
    FROM (
        SELECT delivery_id, customer_id, device_id, window_ms, reading, clip_round + 1,
               if(min(reading) OVER w = max(reading) OVER w, 0,
                  abs(reading - avg(reading) OVER w) / stddev_pop(reading) OVER w) AS z
        FROM passes p WHERE changed AND round(p.z, 6) <= 3
        WINDOW w AS (PARTITION BY customer_id, device_id, window_ms)
    )
)
SELECT delivery_id, customer_id, device_id, epoch_ms(window_ms) AS window_start, reading,
       clip_round, z
FROM passes WHERE round(z, 6) > 3
