WITH RECURSIVE labels(author_sid, component_sid) USING KEY (author_sid) AS (
    SELECT DISTINCT author_sid, author_sid FROM collaboration_flags WHERE author_sid <> 'n/a'
    UNION ALL
    SELECT b, min(changed.component_sid)
    FROM labels changed
    JOIN named_links ON a = changed.author_sid
    JOIN recurring.labels held ON held.author_sid = b
    WHERE changed.component_sid < held.component_sid
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY component_sid) AS component_size FROM labels
