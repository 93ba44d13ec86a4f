-- The columns of the article dimension that do not depend on the learned language.
SELECT DISTINCT article_sid, article_doi, url, coalesce(title, 'n/a') AS title, publication_date,
    abstract IS NOT NULL AS has_abstract, reference_count IS NOT NULL AS has_references,
    has_abstract OR has_references AS has_sufficient_text,
    article_doi IN (SELECT lower(doi) FROM article_vectors) AS has_embedding,
    is_sole, is_internal, is_external, is_member_collaboration
FROM article_attributes JOIN collaboration_flags USING (article_sid, publication_date)
