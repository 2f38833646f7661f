-- uses: tenant_tiers
WITH counts AS (
    SELECT tier, epoch_ms(arrived_at) // 60000 AS minute, count(*) AS arrived
    FROM measurements JOIN tenant_tiers USING (customer_id) GROUP BY ALL
),
series AS (
    SELECT tier, minute, coalesce(arrived, 0) AS deliveries
    FROM (
        SELECT unnest(['heavy', 'medium', 'light']) AS tier, minute
        FROM (SELECT unnest(generate_series(min(minute), max(minute))) AS minute FROM counts)
    ) LEFT JOIN counts USING (tier, minute)
)
SELECT tier, epoch_ms(minute * 60000) AS minute_start, deliveries,
       if(count(*) OVER w = 30, avg(deliveries) OVER w, NULL) AS baseline,
       CASE WHEN baseline IS NULL THEN 'warming_up'
            WHEN deliveries > 2 * baseline THEN 'high'
            WHEN deliveries < baseline / 2 THEN 'low'
            ELSE 'normal' END AS health
FROM series
WINDOW w AS (PARTITION BY tier ORDER BY minute ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
