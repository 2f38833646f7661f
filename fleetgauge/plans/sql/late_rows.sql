-- uses: kept_deliveries
SELECT delivery_id, customer_id, device_id, epoch_ms(window_ms) AS window_start, behind_ms,
       if(behind_ms < 15000, 'refire', 'too_late') AS lateness
FROM kept_deliveries WHERE behind_ms >= 5000
