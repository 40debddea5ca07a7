WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT id_a, id_b
    FROM (SELECT a.doc_id AS id_a, b.doc_id AS id_b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = id_a
    JOIN sizes b ON b.doc_id = id_b
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, id_b FROM reached JOIN links ON other_id = id_a
), components AS (
    SELECT doc_id, min(other_id) AS component_id, count(*) AS component_size FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept, component_size
FROM sizes JOIN components USING (doc_id)
