WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
                 len(words) AS n
          FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT first, second
    FROM (SELECT a.doc_id AS first, b.doc_id AS second, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = first
    JOIN sizes b ON b.doc_id = second
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, second FROM reached JOIN links ON other = first
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
