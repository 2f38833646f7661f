-- uses: scanned_bodies
SELECT * EXCLUDE (any_case),
       fault IS NULL AS valid,
       epoch_ms(ingest_ts) AS api_ingest_ts,
       epoch_ms(ingest_ts) // 60000 * 60000 AS window_ms,
       coalesce(length(body), 0) BETWEEN 10 AND 100 AS fits,
       row_number() OVER (ORDER BY ingest_ts, request_id) AS position
FROM api_requests JOIN scanned_bodies USING (request_id)
WHERE NOT any_case
