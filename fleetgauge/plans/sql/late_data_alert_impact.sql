-- uses: kept_deliveries
WITH flagged AS (
    SELECT *, abs(reading - avg(reading) OVER w) / stddev_pop(reading) OVER w AS z
    FROM (
        SELECT *, coalesce(behind_ms >= 15000, false) AS too_late, unnest([true, false]) AS live
        FROM kept_deliveries
    )
    WHERE NOT (live AND too_late)
    WINDOW w AS (PARTITION BY live, customer_id, device_id, window_ms)
    QUALIFY min(reading) OVER w < max(reading) OVER w AND round(z, 6) > 3
)
SELECT delivery_id, customer_id, device_id, epoch_ms(window_ms) AS window_start, reading, z,
       CASE WHEN live THEN 'spurious' WHEN too_late THEN 'lost' ELSE 'hidden' END AS impact
FROM flagged
QUALIFY count(*) OVER (PARTITION BY delivery_id) = 1
