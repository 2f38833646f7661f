-- uses: counted=kept_deliveries, scored
SELECT window_start, count(DISTINCT (customer_id, device_id)) FILTER (n >= 11) AS judged_devices,
       count(DISTINCT (customer_id, device_id)) FILTER (is_anomaly) AS anomalous_devices,
       count(DISTINCT customer_id) FILTER (is_anomaly) AS anomalous_tenants,
       if(anomalous_devices >= 5 AND anomalous_tenants >= 3
          AND 5 * anomalous_devices >= 3 * judged_devices, 'systemic', 'local') AS verdict
FROM scored
GROUP BY window_start
HAVING bool_or(is_anomaly)
