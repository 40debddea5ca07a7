records AS (SELECT DISTINCT submission_id AS id, batch_id, written_at, received_at, $body_words FROM submissions)
