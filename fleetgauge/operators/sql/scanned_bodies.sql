-- Each request's fields by the lenient scan, with exact names and with names in any case.
WITH fields AS (
    SELECT request_id, any_case,
           list_reverse(regexp_extract_all(body, pattern, 1)) AS names,
           list_reverse(regexp_extract_all(body, pattern, 2)) AS texts,
           list_transform(['customerId', 'deviceId', 'ts', 'reading'], lambda name: lower(name))
               AS folded
    FROM (
        SELECT *, unnest([false, true]) AS any_case,
               '"(\w+)"[\s\x0B]*:[\s\x0B]*"?([^,"}]+)"?' AS pattern
        FROM api_requests
    )
),
picked AS (
    SELECT request_id, any_case,
           list_transform(wanted, lambda name: texts[list_position(found, name)]) AS raw
    FROM (
        SELECT *,
               if(any_case, folded, ['customerId', 'deviceId', 'ts', 'reading']) AS wanted,
               if(any_case, list_transform(names, lambda name: lower(name)), names) AS found
        FROM fields
    )
),
parsed AS (
    SELECT request_id, any_case, list_count(bare) AS present,
           if(bare[1] IS NULL, NULL, raw[1]) AS customer_id,
           if(bare[2] IS NULL, NULL, raw[2]) AS device_id,
           if(regexp_full_match(bare[3], '[+-]?\d+'), try_cast(bare[3] AS BIGINT), NULL) AS ts,
           if(regexp_full_match(bare[4], '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)'),
              coalesce(try_cast(bare[4] AS DOUBLE), 'Infinity'), NULL) AS reading
    FROM (
        SELECT *,
               list_transform(raw, lambda text:
                   nullif(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS bare
        FROM picked
    )
)
SELECT * EXCLUDE (present),
       CASE WHEN present < 4 THEN 'missing'
            WHEN ts IS NULL OR reading IS NULL THEN 'not_numeric'
            WHEN reading NOT BETWEEN -100 AND 200 THEN 'out_of_range' END AS fault
FROM parsed
