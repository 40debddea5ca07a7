WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles,
$exact
SELECT
    if(size_a < size_b, id_a, id_b) AS inner_id,
    if(size_a < size_b, id_b, id_a) AS outer_id,
    n_shared / least(size_a, size_b) AS containment,
    jaccard
FROM exact WHERE size_a != size_b AND containment >= 0.9 AND jaccard < 0.8
