WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles,
$exact
SELECT
    id AS article_id,
    row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, other_id)::INT AS place,
    other_id AS neighbour_id,
    jaccard
FROM near WHERE jaccard >= 0.5 QUALIFY place <= 5
