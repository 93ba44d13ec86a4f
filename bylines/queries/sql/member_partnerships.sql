SELECT institution_sid, collaborator_institution_sid,
    CAST(year(publication_date) AS INT) AS publication_year, count(*) AS article_count,
    count(*) FILTER (prior_count = 0) AS new_article_count, avg(novelty_index) AS avg_novelty,
    CAST(sum(count(*)) OVER (
        PARTITION BY institution_sid, collaborator_institution_sid ORDER BY publication_year
    ) AS BIGINT) AS articles_to_date
FROM institution_pair_history
JOIN novelty_index USING (article_sid)
JOIN member_articles USING (article_sid)
WHERE institution_sid < collaborator_institution_sid
  AND NOT list_has_any([institution_sid, collaborator_institution_sid], ['n/a', 'OTHER'])
GROUP BY institution_sid, collaborator_institution_sid, publication_year
