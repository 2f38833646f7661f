-- uses: requests, strict_requests
SELECT request_id,
       CASE WHEN l.valid AND s.reject_reason IS NOT NULL THEN 'lenient_only'
            WHEN NOT l.valid AND s.reject_reason IS NULL THEN 'strict_only'
            WHEN l.valid AND (l.customer_id, l.device_id, l.ts, l.reading)
                          <> (s.customer_id, s.device_id, s.ts, s.reading) THEN 'values'
       END AS difference
FROM requests l JOIN strict_requests s USING (request_id)
WHERE difference IS NOT NULL
