-- uses: counted=kept_deliveries, scored
SELECT delivery_id, customer_id, device_id, window_start, reading, n, z
FROM scored WHERE is_anomaly AND n >= 30
