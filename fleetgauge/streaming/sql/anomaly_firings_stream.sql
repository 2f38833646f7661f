-- uses: timely_deliveries
SELECT delivery_id, firing::INT AS firing,
       printf('Device %s@%s, measurement %.1f C, time %d',
              device_id, customer_id, round(reading, 1), ts) AS message
FROM (
    SELECT *, unnest(generate_series(first_firing, last_firing)) AS firing
    FROM (
        SELECT *, count(*) FILTER (behind_ms >= 5000) OVER (w ORDER BY position) AS first_firing,
               count(*) FILTER (behind_ms >= 5000) OVER w AS last_firing
        FROM timely_deliveries
        WINDOW w AS (PARTITION BY customer_id, device_id, window_ms)
    )
)
WINDOW pane AS (PARTITION BY customer_id, device_id, window_ms, firing)
QUALIFY min(reading) OVER pane < max(reading) OVER pane
    AND round(abs(reading - avg(reading) OVER pane) / stddev_pop(reading) OVER pane, 6) > 3
