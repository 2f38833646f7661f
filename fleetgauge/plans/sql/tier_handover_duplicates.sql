-- uses: arrivals=arrivals_at_both_jobs, verdicts
SELECT customer_id, moved_at, from_tier, to_tier, count(by_single) AS deliveries,
       count(*) FILTER (by_single) AS duplicates,
       count(*) FILTER (by_single AND NOT by_tier) AS escaped,
       count(*) FILTER (by_tier AND NOT by_single) AS extra_dropped
FROM tier_moves LEFT JOIN (
    SELECT customer_id, moved_at, s.verdict <> 'kept' AS by_single, t.verdict <> 'kept' AS by_tier
    FROM tiered_deliveries d
    JOIN verdicts s ON s.position = 2 * d.position
    JOIN verdicts t ON t.position = 2 * d.position + 1
) USING (customer_id, moved_at)
GROUP BY ALL
