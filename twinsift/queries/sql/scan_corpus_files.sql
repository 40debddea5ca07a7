SELECT corpus, line FROM corpus_lines
