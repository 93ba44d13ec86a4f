SELECT DISTINCT ON (article_doi) article_doi, area_code, votes
FROM vector_areas ORDER BY article_doi, embedding DESC
