-- Every link in both directions.
SELECT DISTINCT x.author_sid AS a, y.author_sid AS b
FROM collaboration_flags x JOIN collaboration_flags y USING (article_sid)
WHERE x.author_sid <> y.author_sid
