-- uses: messages
SELECT customer_id, device_id, uuid, device_type, epoch_ms(window_ms) AS window_start, reading,
       coalesce(if(isnan(p.sigma_limit), NULL, p.sigma_limit), 3) AS sigma_limit,
       abs(reading - avg(reading) OVER w) / stddev_pop(reading) OVER w AS z
FROM (
    SELECT * FROM messages WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, device_id, uuid ORDER BY position) = 1
) LEFT JOIN device_profiles p USING (device_type)
WHERE reading BETWEEN coalesce(if(isnan(min_valid), NULL, min_valid), -100)
                  AND coalesce(if(isnan(max_valid), NULL, max_valid), 200)
WINDOW w AS (PARTITION BY customer_id, device_id, device_type, window_ms)
QUALIFY min(reading) OVER w < max(reading) OVER w
    AND round(z, 6) > coalesce(if(isnan(p.sigma_limit), NULL, p.sigma_limit), 3)
