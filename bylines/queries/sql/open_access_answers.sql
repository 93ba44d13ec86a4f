WITH parsed AS (SELECT doi, TRY_CAST(record_json AS JSON) AS record FROM open_access_records)
SELECT doi, record ->> '$.best_oa_location.url_for_pdf' AS pdf_url,
    CASE WHEN json_type(record, '$.is_oa') = 'BOOLEAN'
         THEN (record ->> '$.is_oa') = 'true' END AS is_oa
FROM parsed
