WITH loads AS (SELECT customer_id, count(*) AS sent FROM measurements GROUP BY ALL),
assigned AS (
    SELECT *, ['heavy', 'medium', 'light'][(
        SELECT 1 + 3 * sum(if(o.sent > l.sent, o.sent, 0)) // sum(o.sent) FROM loads o
    )::INT] AS new_tier
    FROM loads l
)
SELECT customer_id, coalesce(sent, 0) AS deliveries, c.tier AS old_tier,
       coalesce(new_tier, c.tier) AS tier,
       CASE WHEN c.customer_id IS NULL THEN 'inserted'
            WHEN new_tier IS NULL OR new_tier = c.tier THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM assigned FULL JOIN tier_catalog c USING (customer_id)
