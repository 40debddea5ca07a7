$split_lines,
records AS (
    SELECT id, arg_min(words, line) AS words FROM split_lines, settings WHERE len(words) >= shingle_size GROUP BY id
)
