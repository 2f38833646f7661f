-- uses: kept_deliveries
SELECT customer_id, device_id, epoch_ms(window_ms) AS window_start, count(*) AS n,
       sum(reading) AS total, sum(reading * reading) AS total_squares, avg(reading) AS mean,
       if(min(reading) = max(reading), 0, stddev_pop(reading)) AS stddev
FROM kept_deliveries
GROUP BY ALL
