WITH cells AS (
    UNPIVOT (
        SELECT 'article_records' AS table_name, COLUMNS(*) IS NULL FROM article_records
        UNION ALL BY NAME
        SELECT 'researcher_api_records' AS table_name, COLUMNS(*) IS NULL
        FROM researcher_api_records
        UNION ALL BY NAME
        SELECT 'researcher_dump_records' AS table_name, COLUMNS(*) IS NULL
        FROM researcher_dump_records
        UNION ALL BY NAME
        SELECT 'doi_lookups' AS table_name, COLUMNS(*) IS NULL FROM doi_lookups
        UNION ALL BY NAME
        SELECT 'open_access_records' AS table_name, COLUMNS(*) IS NULL FROM open_access_records
        UNION ALL BY NAME
        SELECT 'article_vectors' AS table_name, COLUMNS(*) IS NULL FROM article_vectors
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE is_null
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
    NOT bool_or(is_null) AS passed
FROM cells GROUP BY ALL
