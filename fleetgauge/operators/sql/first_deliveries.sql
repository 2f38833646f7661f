-- uses: deliveries
SELECT * FROM deliveries
QUALIFY row_number() OVER (PARTITION BY customer_id, device_id, uuid ORDER BY position) = 1
