-- uses: counted=timely_in_sliding_windows, scored
SELECT delivery_id, window_start, uuid, customer_id, device_id, ts, reading, n, z, message
FROM scored WHERE is_anomaly
