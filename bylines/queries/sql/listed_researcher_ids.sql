WITH entries AS (
    SELECT unnest(json_extract(TRY_CAST(orcid_id_array AS JSON), '$[*]')) AS entry FROM doi_lookups
)
SELECT DISTINCT entry ->> '$' AS orcid_id FROM entries WHERE json_type(entry) = 'VARCHAR'
