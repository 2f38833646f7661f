WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           if(len(words) < 2, words, list_distinct(
               list_transform(list_zip(words[:-2], words[2:]), lambda two: two[1] || ' ' || two[2])
           )) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+'
               ) AS words
        FROM documents
    )
),
members AS MATERIALIZED (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_no, a.doc_id, a.size, b.row_no, b.doc_id, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable(doc_id, other_id) AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT r.doc_id, l.other_id FROM reachable r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, least(doc_id, smallest) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN (SELECT doc_id, min(other_id) AS smallest FROM reachable GROUP BY ALL)
    USING (doc_id)
