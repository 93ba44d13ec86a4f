SELECT DISTINCT a AS author_sid_a, b AS author_sid_b,
    x.author_full_name AS name_a, y.author_full_name AS name_b
FROM coauthor_links
JOIN author_names x ON x.author_sid = a
JOIN author_names y ON y.author_sid = b
WHERE a < b
