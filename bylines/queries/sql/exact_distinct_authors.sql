SELECT publisher_id, count(DISTINCT version_id) AS record_count,
    count(DISTINCT article_doi) AS articles, count(DISTINCT nullif(author_sid, 'n/a')) AS authors
FROM version_affiliations WHERE publisher_id IS NOT NULL GROUP BY publisher_id
