-- uses: unique_rows=kept_deliveries, counted=unstuck, scored
SELECT delivery_id, customer_id, device_id, window_start, reading, n, z FROM scored WHERE is_anomaly
