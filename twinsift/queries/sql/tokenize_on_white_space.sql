SELECT article_id, len(words)::INT AS n_words, coalesce(array_to_string(words, ' '), '') AS words_text
FROM (SELECT article_id, regexp_extract_all(coalesce(body, ''), '[^ \t\n\v\f\r]+') AS words FROM articles)
