WITH RECURSIVE claims AS (
    SELECT DISTINCT orcid_id, article_doi, lower(full_name) AS name
    FROM researcher_works JOIN researcher_profiles USING (orcid_id)
),
edges AS (
    SELECT DISTINCT a.orcid_id AS a, b.orcid_id AS b
    FROM claims a JOIN claims b USING (article_doi, name) WHERE a.orcid_id <> b.orcid_id
),
reached(orcid_id, other) AS (
    SELECT a, a FROM edges
    UNION
    SELECT orcid_id, b FROM reached JOIN edges ON a = other
)
SELECT orcid_id, min(other) AS first_orcid_id, count(*) AS id_count FROM reached GROUP BY orcid_id
