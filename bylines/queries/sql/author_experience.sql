WITH people AS (SELECT DISTINCT article_sid, author_sid, publication_date FROM authorships)
SELECT author_sid, article_sid,
    row_number() OVER (PARTITION BY author_sid ORDER BY publication_date, article_sid) - 1
        AS previous_member_count,
    (SELECT count(DISTINCT article_doi)
     FROM author_names printed JOIN researcher_works claim USING (orcid_id)
     WHERE printed.author_sid = people.author_sid AND printed.author_sid <> 'n/a'
       AND claim.publication_date < people.publication_date) AS previous_article_count
FROM people
