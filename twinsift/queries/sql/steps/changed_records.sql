last_changes AS (
    SELECT * FROM article_changes WHERE op IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY changed_at DESC, change_id DESC) = 1
),
records AS (
    SELECT article_id AS id, change_id, $body_words FROM last_changes WHERE op = 'put'
    UNION ALL
    SELECT article_id, NULL, $body_words FROM articles ANTI JOIN last_changes USING (article_id)
)
