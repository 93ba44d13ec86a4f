WITH parsed AS (SELECT TRY_CAST(record_json AS JSON) AS record FROM researcher_api_records)
SELECT record ->> '$.orcid-identifier.path' AS orcid_id, record
FROM parsed WHERE orcid_id IS NOT NULL
