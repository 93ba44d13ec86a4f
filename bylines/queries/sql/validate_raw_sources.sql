WITH records AS (
    SELECT 'article_records' AS table_name, record_json, '$.DOI' AS id_path FROM article_records
    UNION ALL
    SELECT 'researcher_api_records', record_json, '$.orcid-identifier.path'
    FROM researcher_api_records
    UNION ALL
    SELECT 'researcher_dump_records', record_json,
        '$.record:record.common:orcid-identifier.common:path'
    FROM researcher_dump_records
    UNION ALL
    SELECT 'open_access_records', record_json, '$.doi' FROM open_access_records
    UNION ALL
    SELECT 'area_exemplars', record_json, '$.DOI' FROM area_exemplars
)
SELECT table_name,
    CASE WHEN record_json IS NULL THEN 'missing'
         WHEN json_type(TRY_CAST(record_json AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
         WHEN json_type(record_json, id_path) IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
         ELSE 'ok' END AS status,
    count(*) AS row_count
FROM records GROUP BY ALL
