WITH known AS (
    SELECT DISTINCT article_sid, author_sid, publication_date FROM authorships
    WHERE NOT is_sole AND 'n/a' NOT IN (author_sid, institution_sid)
)
SELECT x.article_sid, x.author_sid, y.author_sid AS collaborator_sid,
    if(y.author_sid IS NULL, 0,
       rank() OVER (PARTITION BY x.author_sid, y.author_sid ORDER BY x.publication_date) - 1)
        AS prior_count
FROM known x LEFT JOIN known y ON x.article_sid = y.article_sid AND x.author_sid <> y.author_sid
