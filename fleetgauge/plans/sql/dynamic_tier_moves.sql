-- uses: tenant_tiers
WITH loads AS (
    SELECT customer_id, api_ingest_ts // 3600000 AS hour, count(*) AS sent
    FROM measurements GROUP BY ALL
),
assigned AS (
    SELECT *, ['heavy', 'medium', 'light'][(
        SELECT 1 + 3 * sum(if(o.sent > l.sent, o.sent, 0)) // sum(o.sent)
        FROM loads o WHERE o.hour = l.hour
    )::INT] AS to_tier
    FROM loads l
)
SELECT customer_id, epoch_ms((hour + 1) * 3600000) AS effective_at,
       coalesce(lag(to_tier) OVER (PARTITION BY customer_id ORDER BY hour), tier) AS from_tier,
       to_tier, sent AS deliveries
FROM assigned JOIN tenant_tiers USING (customer_id)
QUALIFY from_tier <> to_tier
