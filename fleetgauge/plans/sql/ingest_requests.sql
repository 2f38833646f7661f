-- Every column but the uuid, which only has to be unique.
-- uses: requests
SELECT request_id, if(valid, 202, 400) AS status,
       CASE fault WHEN 'missing' THEN 'Missing required field(s)'
                  WHEN 'not_numeric' THEN 'ts and reading must be numeric'
                  WHEN 'out_of_range' THEN 'Reading out of valid range' END AS reject_reason,
       if(valid, customer_id, NULL) AS customer_id, if(valid, device_id, NULL) AS device_id,
       if(valid, ts, NULL) AS ts, api_ingest_ts, if(valid, reading, NULL) AS reading
FROM requests
