SELECT article_sid, author_sid, institution_sid, publication_date,
    (article_sid, author_sid) IN (
        SELECT (article_sid, author_sid) FROM author_pair_history WHERE prior_count = 0
    ) AS is_new_author_collaboration,
    (article_sid, institution_sid) IN (
        SELECT (article_sid, institution_sid) FROM institution_pair_history WHERE prior_count = 0
    ) AS is_new_institution_collaboration
FROM authorships
