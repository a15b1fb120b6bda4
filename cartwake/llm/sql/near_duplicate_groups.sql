WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM (shingles JOIN sizes USING (doc_id)) a
    JOIN (shingles JOIN sizes USING (doc_id)) b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents
LEFT JOIN sizes USING (doc_id)
