WITH people AS (
    SELECT DISTINCT version_id, author_sid FROM version_affiliations WHERE author_sid <> 'n/a'
)
SELECT x.author_sid AS author_sid_a, y.author_sid AS author_sid_b,
    count(DISTINCT article_doi) AS article_count,
    min(publication_date) AS first_date, max(publication_date) AS last_date
FROM member_versions JOIN people x USING (version_id) JOIN people y USING (version_id)
WHERE x.author_sid < y.author_sid
GROUP BY ALL
