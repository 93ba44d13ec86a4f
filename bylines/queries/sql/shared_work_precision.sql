SELECT distance, count(*) AS match_count, count(own_orcid_id) AS checked_count,
    count(*) FILTER (own_orcid_id = orcid_id) AS correct_count,
    avg((own_orcid_id = orcid_id)::INT) AS correct_share
FROM match_by_shared_work GROUP BY distance
