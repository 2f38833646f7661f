-- Measurements with their window, and the mark that all earlier arrivals had set.
SELECT *,
       epoch_ms(arrived_at) AS arrived_ms,
       api_ingest_ts // 60000 * 60000 AS window_ms,
       row_number() OVER arrival AS position,
       max(api_ingest_ts) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - (api_ingest_ts // 60000 + 1) * 60000 AS behind_ms
FROM measurements
WINDOW arrival AS (ORDER BY arrived_at, delivery_id)
