-- uses: kept_deliveries, tenant_tiers
SELECT tier, epoch_ms(check_ms) AS checked_at, sum(held)::BIGINT AS entries,
       count(*) AS devices, max(held) AS max_device_entries
FROM (
    SELECT tier, check_ms, customer_id, device_id, 2 * count(*) AS held
    FROM (SELECT *, (arrived_ms // 60000 + unnest(range(11))) * 60000 AS check_ms FROM kept_deliveries)
    JOIN tenant_tiers USING (customer_id)
    WHERE arrived_ms <= check_ms AND check_ms < arrived_ms + 600000
    GROUP BY ALL
)
GROUP BY ALL
