-- uses: admissions
SELECT request_id, customer_id, epoch_ms(window_ms) AS minute_start, request_no, rate_limit
FROM admissions WHERE outcome = 'throttled'
