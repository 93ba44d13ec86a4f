-- DuckDB measures edit distance in bytes, so each character in use gets a one-byte stand-in.
WITH written AS (
    SELECT author_full_name AS name FROM author_names
    UNION SELECT full_name FROM researcher_profiles WHERE full_name IS NOT NULL
),
spellings AS (SELECT name FROM written UNION SELECT lower(name) FROM written),
characters AS (SELECT DISTINCT unnest(string_split(name, '')) AS letter FROM spellings),
alphabet AS (
    SELECT string_agg(letter, '') AS used,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS narrow
    FROM characters
)
SELECT name, translate(name, (SELECT used FROM alphabet), (SELECT narrow FROM alphabet)) AS letters
FROM spellings
