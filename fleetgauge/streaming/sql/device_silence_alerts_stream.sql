WITH silences AS (
    SELECT customer_id, device_id, seen,
           lead(seen) OVER (PARTITION BY customer_id, device_id ORDER BY seen) AS next_seen
    FROM (SELECT DISTINCT customer_id, device_id, epoch_ms(arrived_at) AS seen FROM measurements)
    QUALIFY coalesce(next_seen >= seen + 600000, max(seen) OVER () > seen + 615000)
)
SELECT customer_id, device_id, 'silent' AS event, epoch_ms(seen) AS last_seen,
       epoch_ms(seen + 600000) AS event_at
FROM silences
UNION ALL
SELECT customer_id, device_id, 'resumed', epoch_ms(seen), epoch_ms(next_seen)
FROM silences WHERE next_seen IS NOT NULL
