WITH members AS (
    SELECT request_id,
           list_transform(['customerId', 'deviceId', 'ts', 'reading'], lambda name:
               list_reverse(json_extract(object, '$.*'))[
                   list_position(list_reverse(json_keys(object)), name)]) AS member
    FROM (
        SELECT request_id, if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, '{}') AS object
        FROM api_requests
    )
),
parsed AS (
    SELECT request_id, member[1] ->> '$' AS customer_id, member[2] ->> '$' AS device_id,
           list_count(bare) = 4 AND json_type(member[1]) = 'VARCHAR'
               AND json_type(member[2]) = 'VARCHAR' AS present,
           if(regexp_full_match(bare[3], '[+-]?\d+'), try_cast(bare[3] AS BIGINT), NULL) AS ts,
           if(regexp_full_match(bare[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              coalesce(try_cast(bare[4] AS DOUBLE), 'Infinity'), NULL) AS reading
    FROM (
        SELECT *,
               list_transform(member, lambda value: nullif(
                   regexp_replace(value ->> '$', '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS bare
        FROM members
    )
)
SELECT * EXCLUDE (present),
       CASE WHEN NOT present THEN 'Missing required field(s)'
            WHEN ts IS NULL OR reading IS NULL THEN 'ts and reading must be numeric'
            WHEN reading NOT BETWEEN -100 AND 200 THEN 'Reading out of valid range'
       END AS reject_reason
FROM parsed
