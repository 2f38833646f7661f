WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT row_no, place, word,
           bool_or(seen) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) IS TRUE AS gone
    FROM (
        SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen
        FROM windows
    )
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
