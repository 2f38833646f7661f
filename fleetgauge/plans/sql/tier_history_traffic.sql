-- uses: tiered_deliveries, tenant_tiers
SELECT d.tier, epoch_ms(api_ingest_ts // 3600000 * 3600000) AS hour_start, count(*) AS deliveries,
       count(DISTINCT customer_id) AS tenants, max(in_minute) AS peak_minute_deliveries,
       count(*) FILTER (d.tier <> listed.tier) AS restated
FROM (SELECT *, count(*) OVER (PARTITION BY tier, window_ms) AS in_minute FROM tiered_deliveries) d
JOIN tenant_tiers listed USING (customer_id)
GROUP BY ALL
