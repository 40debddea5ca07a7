WITH settings(shingle_size) AS (VALUES (3)),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY changed_at NULLS FIRST, change_id)::INT AS version_no
    FROM (
        SELECT article_id, changed_at, change_id, body FROM article_changes WHERE op = 'put'
        UNION
        SELECT article_id, NULL, NULL, body FROM articles
    )
),
records AS (SELECT *, version_no || ' ' || article_id AS id, $body_words FROM versions),
$shingles,
in_order AS (
    SELECT *, lag(members) OVER history AS previous, if(version_no > 1, first(members) OVER history, NULL) AS earliest
    FROM records LEFT JOIN (SELECT id, list(shingle) AS members FROM shingles GROUP BY id) USING (id)
    WINDOW history AS (PARTITION BY article_id ORDER BY version_no)
)
SELECT
    change_id,
    article_id,
    version_no,
    with_previous / (len(members) + len(previous) - with_previous) AS jaccard_previous,
    with_earliest / (len(members) + len(earliest) - with_earliest) AS jaccard_first
FROM (
    SELECT
        *,
        len(list_intersect(members, previous)) AS with_previous,
        len(list_intersect(members, earliest)) AS with_earliest
    FROM in_order WHERE change_id IS NOT NULL
)
