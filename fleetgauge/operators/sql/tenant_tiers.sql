SELECT DISTINCT customer_id, if(tier IN ('heavy', 'medium'), tier, 'light') AS tier
FROM measurements LEFT JOIN tier_catalog USING (customer_id)
