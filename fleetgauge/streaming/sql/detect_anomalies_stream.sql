-- uses: counted=timely_deliveries, scored
SELECT delivery_id, uuid, customer_id, device_id, window_start, ts, reading, z, message
FROM scored WHERE is_anomaly
