WITH people AS (SELECT DISTINCT article_sid, author_sid, publication_date FROM authorships),
counted AS (
    SELECT article_sid,
        rank() OVER (pair ORDER BY publication_date) - 1 AS earlier,
        rank() OVER (pair ORDER BY publication_date DESC) - 1 AS later
    FROM people x JOIN people y USING (article_sid, publication_date)
    WHERE x.author_sid < y.author_sid
    WINDOW pair AS (PARTITION BY x.author_sid, y.author_sid)
)
SELECT article_sid, max(earlier) AS collaboration_duration, max(later) AS collaboration_continuation
FROM counted GROUP BY article_sid
