-- uses: tenant_tiers
WITH minutes AS (
    SELECT tier, minute, sum(sent)::BIGINT AS sent, max(sent) AS by_one_device
    FROM (
        SELECT tier, api_ingest_ts // 60000 AS minute, customer_id, device_id, count(*) AS sent
        FROM measurements JOIN tenant_tiers USING (customer_id) GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT 'measurements-' || tier AS topic,
       max(sent) AS peak_per_minute,
       max(by_one_device) AS device_peak_per_minute,
       ceil(max(sent) * 100 / 60000)::BIGINT AS partitions,
       max(by_one_device) / 60000 AS device_partition_share
FROM minutes
GROUP BY ALL
