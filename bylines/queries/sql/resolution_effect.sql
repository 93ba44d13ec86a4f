WITH stages AS (
    SELECT institution_sid, article_sid, author_sid, true AS is_printed FROM collaboration_flags
    UNION ALL SELECT institution_sid, article_sid, author_sid, false FROM resolved_collaborations
)
SELECT institution_sid,
    count(DISTINCT article_sid) FILTER (is_printed) AS printed_articles,
    count(DISTINCT author_sid) FILTER (is_printed AND author_sid <> 'n/a') AS printed_authors,
    count(DISTINCT article_sid) FILTER (NOT is_printed) AS resolved_articles,
    count(DISTINCT author_sid) FILTER (NOT is_printed AND author_sid <> 'n/a') AS resolved_authors
FROM stages GROUP BY institution_sid
