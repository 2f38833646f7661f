-- uses: counted=kept_deliveries, scored, tenant_tiers
SELECT tier, window_start, count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies,
       anomalies / readings AS anomaly_rate, count(DISTINCT (customer_id, device_id)) AS devices,
       count(DISTINCT (customer_id, device_id)) FILTER (is_anomaly) AS anomalous_devices
FROM scored JOIN tenant_tiers USING (customer_id)
GROUP BY tier, window_start
