-- uses: counted=kept_deliveries, scored
SELECT sigma_limit,
       count(delivery_id) AS anomalies,
       count(DISTINCT (customer_id, device_id)) FILTER (delivery_id IS NOT NULL) AS devices
FROM (SELECT unnest([2.5, 3, 3.5, 4, 5, 6])::DOUBLE AS sigma_limit)
LEFT JOIN scored ON round(z, 6) > sigma_limit
GROUP BY ALL
