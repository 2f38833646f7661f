-- uses: counted=deliveries_in_sliding_windows, scored
SELECT delivery_id, window_start, customer_id, device_id, reading, n, z FROM scored WHERE is_anomaly
