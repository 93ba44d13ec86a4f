SELECT 'doi_lookups' AS table_name, (SELECT count(*) FROM select_member_articles) AS wanted_count,
    (SELECT count(*) FROM pending_doi_lookups) AS pending_count
UNION ALL
SELECT 'researcher_api_records', (SELECT count(*) FROM listed_researcher_ids),
    (SELECT count(*) FROM pending_researcher_ids)
UNION ALL
SELECT 'article_vectors', count(*),
    count(*) FILTER (article_doi NOT IN (SELECT lower(doi) FROM article_vectors))
FROM member_articles
UNION ALL
SELECT 'open_access_records', count(*),
    count(*) FILTER (article_doi NOT IN (SELECT lower(doi) FROM open_access_records))
FROM member_articles
