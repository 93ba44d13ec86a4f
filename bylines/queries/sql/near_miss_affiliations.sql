-- DuckDB measures edit distance in bytes, so each character in use gets a one-byte stand-in.
WITH parts AS (
    SELECT affiliation_name, article_count,
        trim(unnest(regexp_split_to_array(lower(affiliation_name), '[,;]')), ' ') AS part
    FROM match_affiliations WHERE NOT is_member
),
spellings AS (
    SELECT institution_sid, lower(unnest([institution_name, pretty_name])) AS name FROM institutions
),
characters AS (
    SELECT unnest(string_split(part, '')) AS letter FROM parts
    UNION SELECT unnest(string_split(name, '')) FROM spellings
),
alphabet AS (
    SELECT string_agg(letter, '') AS used,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS narrow
    FROM characters
)
SELECT affiliation_name,
    levenshtein(translate(part, used, narrow), translate(name, used, narrow))::INT AS distance,
    institution_sid AS member_sid, article_count
FROM parts, spellings, alphabet
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY affiliation_name ORDER BY distance, member_sid) = 1
