-- uses: strict_requests
SELECT r.request_id, r.reject_reason, ok.customer_id, ok.device_id, ok.ts, ok.reading
FROM strict_requests r
LEFT JOIN strict_requests ok ON ok.request_id = r.request_id AND ok.reject_reason IS NULL
