SELECT publisher_id, count(DISTINCT article_doi) AS article_count,
    count(DISTINCT article_doi) FILTER (is_oa IS NOT NULL) AS checked_count,
    count(DISTINCT article_doi) FILTER (is_oa) AS open_count,
    open_count / nullif(checked_count, 0) AS open_share
FROM article_versions LEFT JOIN open_access_answers answer ON lower(answer.doi) = article_doi
WHERE publisher_id IS NOT NULL
GROUP BY publisher_id
