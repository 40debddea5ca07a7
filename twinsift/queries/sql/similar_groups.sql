WITH settings(shingle_size, hash_count, band_size) AS (VALUES (3, 100, 4)),
$article_records,
$shingles,
$signatures,
$estimated,
$banded,
links AS (
    SELECT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS other_id
    FROM estimated JOIN banded USING (id_a, id_b) WHERE estimate >= 0.8
),
grouped AS (
    WITH RECURSIVE reached AS (
        SELECT id AS article_id, id FROM records
        UNION
        SELECT article_id, other_id FROM reached JOIN links USING (id)
    )
    SELECT article_id, min(id) AS group_id FROM reached GROUP BY article_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
