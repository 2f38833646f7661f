-- uses: arrivals=delivery_arrivals, verdicts, tenant_tiers
SELECT tier, epoch_ms(arrived_ms // 600000 * 600000) AS window_start, count(*) AS deliveries,
       count(*) FILTER (verdict = 'dup_uuid') AS uuid_hits,
       count(*) FILTER (verdict = 'dup_ts') AS ts_hits,
       (uuid_hits + ts_hits) / count(*) AS hit_rate,
       count(*) >= 20 AND 5 * (uuid_hits + ts_hits) > count(*) AS page
FROM deliveries JOIN verdicts USING (position) JOIN tenant_tiers USING (customer_id)
GROUP BY tier, window_start
