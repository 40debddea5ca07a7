split_lines AS (
    SELECT corpus, line, pieces[1] AS id, pieces[2:] AS words
    FROM (SELECT *, list_filter(string_split(line, ' '), lambda piece: piece != '') AS pieces FROM corpus_lines)
)
