WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles,
$exact,
feeds AS (
    SELECT id, feed, count(*) OVER (PARTITION BY feed) AS size FROM records WHERE len(words) >= 3 AND feed IS NOT NULL
)
SELECT
    a.feed,
    b.feed AS other_feed,
    count(*) AS n_pairs,
    count(DISTINCT a.id) AS n_articles,
    count(DISTINCT a.id) / any_value(a.size) AS share
FROM near JOIN feeds a USING (id) JOIN feeds b ON b.id = other_id
WHERE jaccard >= 0.8 GROUP BY a.feed, b.feed
