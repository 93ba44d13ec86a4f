SELECT a AS author_sid_a, c AS author_sid_c,
    CAST(min(levenshtein(x.letters, y.letters)) AS INT) AS distance, shared_coauthors
FROM shared_coauthor_counts
JOIN author_names printed_a ON printed_a.author_sid = a
JOIN author_names printed_c ON printed_c.author_sid = c
JOIN one_byte_names x ON x.name = printed_a.author_full_name
JOIN one_byte_names y ON y.name = printed_c.author_full_name
WHERE a < c
GROUP BY ALL HAVING distance < 5
