SELECT pair.article_sid, x.institution_sid, y.institution_sid AS collaborator_institution_sid,
    CAST(sum(prior_count) AS BIGINT) AS prior_count
FROM author_pair_history pair
JOIN authorships x ON x.article_sid = pair.article_sid AND x.author_sid = pair.author_sid
JOIN authorships y ON y.article_sid = pair.article_sid AND y.author_sid = collaborator_sid
WHERE x.institution_sid <> y.institution_sid
GROUP BY ALL
