SELECT orcid_id, md5(max(record_json)) AS record_md5,
    CAST(length(max(record_json)) AS INT) AS record_length
FROM researcher_api_records JOIN listed_researcher_ids USING (orcid_id)
GROUP BY orcid_id
