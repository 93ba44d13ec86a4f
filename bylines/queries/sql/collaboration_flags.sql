WITH seats AS (
    SELECT article_sid, author_sid,
        coalesce(member_sid, if(affiliation_name IS NULL, 'n/a', 'OTHER')) AS institution_sid,
        publication_date, cited_count, bool_or(author_index = 0) AS is_first_author
    FROM flatten_article_authors GROUP BY ALL
),
sizes AS (
    SELECT article_sid, count(DISTINCT author_sid) AS people,
        count(DISTINCT institution_sid) AS places,
        count(DISTINCT institution_sid) FILTER (institution_sid NOT IN ('n/a', 'OTHER')) AS members
    FROM seats GROUP BY article_sid
)
SELECT article_sid, author_sid, institution_sid, publication_date, cited_count,
    people = 1 AS is_sole, people > 1 AND places = 1 AS is_internal,
    people > 1 AND places > 1 AS is_external,
    people > 1 AND members > 1 AS is_member_collaboration, is_first_author
FROM seats JOIN sizes USING (article_sid)
