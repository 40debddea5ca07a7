WITH records AS (SELECT id, $body_words FROM (SELECT doc_id::VARCHAR AS id, text AS body FROM documents))
SELECT id, len(words)::INT AS n_words FROM records WHERE n_words >= 3
