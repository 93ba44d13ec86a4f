SELECT mapped.author_sid, max(mapped.orcid_id) AS orcid_id,
    first(author_full_name ORDER BY length(author_full_name) DESC, author_full_name DESC)
        AS author_full_name
FROM author_mapping mapped JOIN author_names printed ON printed.author_sid = old_author_sid
GROUP BY mapped.author_sid
