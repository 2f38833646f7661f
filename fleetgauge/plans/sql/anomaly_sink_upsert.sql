-- uses: kept_deliveries
WITH flagged AS (
    SELECT *, abs(reading - avg(reading) OVER w) / stddev_pop(reading) OVER w AS z
    FROM (SELECT *, unnest([true, false]) AS early FROM kept_deliveries)
    WHERE NOT early OR arrived_ms < window_ms + 65000
    WINDOW w AS (PARTITION BY early, customer_id, device_id, window_ms)
    QUALIFY min(reading) OVER w < max(reading) OVER w AND round(z, 6) > 3
)
SELECT customer_id, device_id, epoch_ms(window_ms) AS window_start, uuid,
       CASE WHEN bool_and(early) THEN 'retracted' WHEN bool_or(early) THEN 'confirmed' ELSE 'added'
       END AS state,
       coalesce(max(z) FILTER (NOT early), max(z)) AS z
FROM flagged
GROUP BY ALL
