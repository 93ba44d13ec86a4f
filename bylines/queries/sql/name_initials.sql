SELECT name,
    list_transform(list_filter(string_split(name, ' '), lambda word: word <> ''),
                   lambda word: upper(word[1])) AS initials
FROM one_byte_names
