-- uses: tenant_tiers
SELECT tier, window_start, sum(sent)::BIGINT AS deliveries, count(*) AS tenants,
       first(customer_id ORDER BY sent DESC, customer_id) AS top_customer_id,
       max(sent) / sum(sent) AS top_share,
       sum(sent) * sum(sent) / (count(*) * sum(sent * sent)) AS fairness
FROM (
    SELECT tier, epoch_ms(epoch_ms(arrived_at) // 600000 * 600000) AS window_start, customer_id,
           count(*) AS sent
    FROM measurements JOIN tenant_tiers USING (customer_id) GROUP BY ALL
)
GROUP BY ALL
