-- uses: requests
SELECT *,
       CASE WHEN customer_id IS NOT NULL AND request_no > rate_limit THEN 'throttled'
            WHEN NOT valid THEN 'invalid'
            WHEN NOT fits THEN 'bad_size'
            ELSE 'accepted' END AS outcome,
       if(outcome = 'accepted', 'measurements-' || tier, NULL) AS topic,
       if(outcome = 'accepted', device_id || '@' || customer_id, NULL) AS msg_key
FROM (
    SELECT r.*,
           row_number() OVER (PARTITION BY customer_id, window_ms ORDER BY position) AS request_no,
           coalesce(rate_limit, 60) AS rate_limit,
           if(tier IN ('heavy', 'medium'), tier, 'light') AS tier
    FROM requests r LEFT JOIN tenants USING (customer_id) LEFT JOIN tier_catalog USING (customer_id)
)
