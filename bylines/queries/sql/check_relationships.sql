WITH dois AS (
    SELECT 'article_vectors' AS check_name, lower(doi) AS value FROM article_vectors
    UNION ALL SELECT 'open_access_records', lower(doi) FROM open_access_records
    UNION ALL SELECT 'researcher_works', lower(article_doi) FROM researcher_works
),
tested AS (
    SELECT *, value NOT IN (SELECT lower(doi) FROM article_records) AS is_orphan FROM dois
    UNION ALL
    SELECT 'exemplar_vectors', area_code, area_code NOT IN (SELECT area_code FROM research_areas)
    FROM exemplar_vectors
)
SELECT check_name, count(value) AS checked_rows, count(value) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT value) FILTER (is_orphan) AS orphan_values
FROM tested GROUP BY check_name
