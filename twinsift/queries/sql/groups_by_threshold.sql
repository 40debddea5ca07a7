WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles,
$exact,
connected AS (
    WITH RECURSIVE reached AS (
        SELECT id AS article_id, id, unnest([70, 80, 90]) AS percent FROM sizes
        UNION
        SELECT article_id, other_id, percent FROM reached JOIN near USING (id) WHERE jaccard >= percent / 100
    )
    SELECT * FROM reached
)
SELECT
    article_id,
    min(id) FILTER (percent = 70) AS group_70,
    min(id) FILTER (percent = 80) AS group_80,
    min(id) FILTER (percent = 90) AS group_90
FROM connected GROUP BY article_id
