SELECT DISTINCT article_doi, article_sid
FROM member_versions WHERE article_doi NOT IN (SELECT lower(doi) FROM doi_lookups)
