-- Deliveries with the tier that their tenant had when the gateway received them.
-- uses: deliveries, tier_moves
SELECT d.*, coalesce(to_tier, 'light') AS tier, moved_at
FROM deliveries d ASOF LEFT JOIN tier_moves m
    ON d.customer_id = m.customer_id AND epoch_ms(api_ingest_ts) >= moved_at
