WITH parsed AS (
    SELECT TRY_CAST(record_json AS JSON) -> '$.record:record' AS record FROM researcher_dump_records
)
SELECT record ->> '$.common:orcid-identifier.common:path' AS orcid_id, record
FROM parsed WHERE orcid_id IS NOT NULL
