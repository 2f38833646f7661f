-- The instants at which a tenant's tier becomes another one.
SELECT *, lag(to_tier, 1, 'light') OVER (PARTITION BY customer_id ORDER BY moved_at) AS from_tier
FROM (
    SELECT customer_id, epoch_ms(epoch_ms(effective_at)) AS moved_at,
           arg_max(if(tier IN ('heavy', 'medium'), tier, 'light'), change_id) AS to_tier
    FROM tier_changes
    GROUP BY ALL
)
QUALIFY from_tier <> to_tier
