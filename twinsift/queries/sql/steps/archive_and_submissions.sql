-- The prefixes keep the two tables' ids apart and make the article id_a of every pair between them.
sent AS (SELECT DISTINCT * FROM submissions),
records AS (
    SELECT 'a' || article_id AS id, $body_words FROM articles
    UNION ALL
    SELECT 's' || submission_id, $body_words FROM sent
)
