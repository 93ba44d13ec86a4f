SELECT article_sid, author_sid, institution_sid,
    article_citations / area_size AS normalized_article_citations,
    institution_citations / area_size AS normalized_institution_citations,
    author_citations / area_size AS normalized_author_citations
FROM citation_attribution JOIN member_areas USING (article_sid)
