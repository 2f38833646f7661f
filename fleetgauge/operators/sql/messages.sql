-- Each topic record once, decoded. `reason` is null for a sound one.
WITH members AS (
    SELECT *,
           list_transform(
               ['UUID', 'TS', 'APIIngestTS', 'reading', 'val', 'v', 'deviceType', 'unit', 'meta'],
               lambda name: list_reverse(json_extract(object, '$.*'))[
                   list_position(list_reverse(json_keys(object)), name)]) AS top
    FROM (
        SELECT DISTINCT *,
               if(json_type(try_cast(msg_value AS JSON)) = 'OBJECT', msg_value, NULL) AS object
        FROM topic_records
    )
),
typed AS (
    SELECT *,
           list_transform(member, lambda m: if(json_type(m) = 'VARCHAR', m ->> '$', NULL)) AS texts,
           list_transform(member, lambda m: if(json_type(m) IN ('BIGINT', 'UBIGINT'),
               try_cast(m ->> '$' AS BIGINT), NULL)) AS integers,
           list_transform(member, lambda m: if(json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               try_cast(m ->> '$' AS DOUBLE), NULL)) AS numbers
    FROM (SELECT *, top[1:8] || [top[9] -> '$.fw', top[9] -> '$.battery'] AS member FROM members)
)
SELECT topic, partition_no, offset_no, epoch_ms(appended_at) AS appended_ms, msg_key, msg_value,
       object,
       row_number() OVER (ORDER BY appended_at, topic, partition_no, offset_no) AS position,
       nullif(regexp_extract(msg_key, '(?s)^(.*)@([^@]*)$', 2), '') AS customer_id,
       nullif(regexp_extract(msg_key, '(?s)^(.*)@([^@]*)$', 1), '') AS device_id,
       texts[1] AS uuid, integers[2] AS ts, integers[3] AS api_ingest_ts,
       numbers[4] AS reading, numbers[5] AS val, coalesce(integers[6], 1) AS schema_version,
       texts[7] AS device_type, coalesce(texts[8], 'C') AS unit,
       texts[9] AS firmware, integers[10] AS battery,
       api_ingest_ts // 60000 * 60000 AS window_ms,
       CASE WHEN customer_id IS NULL OR device_id IS NULL THEN 'bad_key'
            WHEN object IS NULL THEN 'malformed'
            WHEN list_count(list_transform(member[1:4], lambda m: m ->> '$')) < 4 OR uuid = ''
                THEN 'missing_field'
            WHEN uuid IS NULL OR ts IS NULL OR api_ingest_ts IS NULL OR reading IS NULL
                THEN 'wrong_type' END AS reason
FROM typed
