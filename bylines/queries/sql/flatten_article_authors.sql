SELECT DISTINCT article_doi, article_sid, CAST(author_index AS INT) AS author_index,
    author_full_name, orcid_id,
    coalesce((author ->> 'authenticated-orcid') = 'true', false) AS is_authenticated,
    author_sid, affiliation_name, member_sid, cited_count, publication_date, index_date
FROM version_affiliations
WHERE version_id IN (SELECT version_id FROM member_articles)
