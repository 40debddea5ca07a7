WITH settings(shingle_size) AS (VALUES (3)),
$line_records,
$shingles
SELECT id, min(id) OVER same AS group_id, count(*) OVER same AS group_size, len(members)::INT AS n_shingles
FROM (SELECT id, list(shingle ORDER BY shingle) AS members FROM shingles GROUP BY id)
WINDOW same AS (PARTITION BY members) QUALIFY group_size > 1
