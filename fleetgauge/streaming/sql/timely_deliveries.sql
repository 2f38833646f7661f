-- uses: kept_deliveries
SELECT * FROM kept_deliveries WHERE coalesce(behind_ms < 15000, true)
