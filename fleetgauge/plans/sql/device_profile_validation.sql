SELECT delivery_id, device_type, firmware, low AS min_valid, high AS max_valid,
       CASE WHEN reading < low THEN 'below' WHEN reading > high THEN 'above' ELSE 'ok' END AS verdict
FROM (
    SELECT delivery_id, reading, device_type, meta.firmware AS firmware,
           coalesce(if(isnan(min_valid), NULL, min_valid), -100) AS low,
           coalesce(if(isnan(max_valid), NULL, max_valid), 200) AS high
    FROM measurements
    LEFT JOIN (
        SELECT * FROM devices
        QUALIFY row_number() OVER (PARTITION BY customer_id, device_id
                                   ORDER BY registered_at DESC, registration_id DESC) = 1
    ) USING (customer_id, device_id)
    LEFT JOIN device_profiles USING (device_type)
)
