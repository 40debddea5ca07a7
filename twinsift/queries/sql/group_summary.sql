WITH settings(shingle_size) AS (VALUES (3)),
$article_records,
$shingles,
$exact,
links AS (SELECT id, other_id FROM near WHERE jaccard >= 0.8),
members AS (
    WITH RECURSIVE reached AS (
        SELECT id AS member, id FROM links
        UNION
        SELECT member, other_id FROM reached JOIN links USING (id)
    )
    SELECT member AS id, min(reached.id) AS group_id FROM reached GROUP BY member
),
totals AS (
    SELECT
        group_id,
        count(*) AS n_articles,
        (sum(degree) // 2)::BIGINT AS n_links,
        count(DISTINCT feed) AS n_feeds,
        first(id ORDER BY degree DESC, id) AS centre_id
    FROM members JOIN records USING (id) JOIN (SELECT id, count(*) AS degree FROM links GROUP BY id) USING (id)
    GROUP BY group_id
),
distances AS (
    WITH RECURSIVE walks AS (
        SELECT group_id, n_articles, centre_id AS id, 0 AS hops FROM totals
        UNION
        SELECT group_id, n_articles, other_id, hops + 1 FROM walks JOIN links USING (id) WHERE hops < n_articles
    )
    SELECT group_id, min(hops) AS hops FROM walks GROUP BY group_id, id
)
SELECT totals.*, max(hops) AS max_hops FROM totals JOIN distances USING (group_id) GROUP BY ALL
