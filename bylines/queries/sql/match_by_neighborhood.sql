WITH ends AS (
    SELECT DISTINCT x.a, y.b AS c
    FROM coauthor_links x JOIN coauthor_links y ON x.b = y.a
    WHERE x.a < x.b AND y.a < y.b
)
SELECT DISTINCT a AS author_sid_a, c AS author_sid_c, x.name AS name_a, y.name AS name_c,
    CAST(levenshtein(x.letters, y.letters) AS INT) AS distance
FROM ends
JOIN author_names printed_a ON printed_a.author_sid = a
JOIN author_names printed_c ON printed_c.author_sid = c
JOIN one_byte_names x ON x.name = printed_a.author_full_name
JOIN one_byte_names y ON y.name = printed_c.author_full_name
WHERE distance < 5
