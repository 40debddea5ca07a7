records AS (SELECT article_id AS id, feed, published_at, $body_words FROM articles)
