SELECT orcid_id FROM listed_researcher_ids EXCEPT SELECT orcid_id FROM researcher_api_records
