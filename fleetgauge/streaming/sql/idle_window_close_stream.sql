-- uses: counted=deliveries_before_closing, scored
SELECT customer_id, device_id, window_start, epoch_ms(window_ms + 75000) AS closed_at,
       count(*) AS n, count(*) FILTER (is_anomaly) AS anomalies
FROM scored
GROUP BY ALL
