SELECT article_sid, author_sid, institution_sid,
    if(is_first_author, cited_count, 0) AS article_citations,
    if(row_number() OVER (PARTITION BY article_sid, institution_sid ORDER BY author_sid) = 1,
       coalesce(cited_count, 0), 0) AS institution_citations,
    coalesce(cited_count, 0) AS author_citations
FROM authorships
