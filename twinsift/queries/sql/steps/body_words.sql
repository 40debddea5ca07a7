list_filter(string_split(coalesce(body, ''), ' '), lambda word: word != '') AS words
