SELECT request_id, coalesce(length(body), 0)::INT AS body_length,
       CASE WHEN body_length < 10 THEN 'too_short'
            WHEN body_length > 100 THEN 'too_long'
            ELSE 'pass' END AS verdict
FROM api_requests
