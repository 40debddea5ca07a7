WITH $split_lines,
judged AS (
    SELECT corpus, line, CASE
        WHEN NOT contains(line, ' ') THEN 'no_separator'
        WHEN id IS NULL THEN 'no_id'
        WHEN len(words) < 3 THEN 'too_short'
        WHEN line > min(if(len(words) >= 3, line, NULL)) OVER (PARTITION BY id) THEN 'id_taken'
        ELSE 'accepted' END AS status
    FROM split_lines
)
SELECT corpus, status, count(*) AS n_rows, count(DISTINCT line) AS n_lines FROM judged GROUP BY ALL
