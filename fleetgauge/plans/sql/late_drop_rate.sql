-- uses: kept_deliveries, tenant_tiers
SELECT tier, epoch_ms(arrived_ms // 600000 * 600000) AS window_start, count(*) AS kept,
       count(*) FILTER (behind_ms BETWEEN 5000 AND 14999) AS late,
       count(*) FILTER (behind_ms >= 15000) AS too_late, too_late / kept AS drop_rate
FROM kept_deliveries JOIN tenant_tiers USING (customer_id)
GROUP BY tier, window_start
