WITH keys AS (
    SELECT 'article_records' AS table_name, lower(doi) AS key_value FROM article_records
    UNION ALL SELECT 'researcher_api_records', orcid_id FROM researcher_api_records
    UNION ALL SELECT 'researcher_dump_records', orcid_id FROM researcher_dump_records
    UNION ALL SELECT 'doi_lookups', lower(doi) FROM doi_lookups
    UNION ALL SELECT 'open_access_records', lower(doi) FROM open_access_records
    UNION ALL SELECT 'article_vectors', lower(doi) FROM article_vectors
)
SELECT table_name, key_value, count(*) AS occurrences
FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
