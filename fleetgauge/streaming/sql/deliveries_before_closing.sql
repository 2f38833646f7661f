-- uses: kept_deliveries
SELECT * FROM kept_deliveries WHERE arrived_ms < window_ms + 75000
