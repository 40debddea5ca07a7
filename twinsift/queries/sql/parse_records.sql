WITH $split_lines
SELECT corpus, id, len(words)::INT AS n_words, coalesce(array_to_string(words, ' '), '') AS words_text
FROM split_lines WHERE contains(line, ' ') AND id IS NOT NULL
