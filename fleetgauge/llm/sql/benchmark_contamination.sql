WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT true, NULL, item_id::VARCHAR, text FROM benchmark
    )
),
phrases AS MATERIALIZED (
    SELECT row_no, is_item, item_id, least(size, 10) AS width, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word,
                 unnest(range(len(words))) AS place FROM split)
),
hits AS (
    SELECT d.row_no, i.item_id, unnest(range(d.place, d.place + i.width)) AS place
    FROM phrases d JOIN phrases i ON d.ahead[1] = i.ahead[1] AND d.ahead[:i.width] = i.ahead
    WHERE i.is_item AND NOT d.is_item AND len(i.ahead) = i.width
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT h.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT h.item_id, ',' ORDER BY h.item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits h USING (row_no)
WHERE NOT is_item
GROUP BY row_no, doc_id
