WITH rates AS (
    SELECT author_sid, count(*) AS publication_count,
        count(DISTINCT article_sid) FILTER (is_external) AS external_count,
        greatest(0.01::DOUBLE, least(0.99::DOUBLE, external_count / publication_count))
            AS collaboration_rate
    FROM authorships GROUP BY author_sid HAVING count(*) >= 10
),
ranked AS (
    SELECT *,
        (SELECT 1 + count(*) FROM rates other
         WHERE other.collaboration_rate < own.collaboration_rate)
            / (SELECT count(*) FROM rates) AS rate_percentile
    FROM rates own
)
SELECT *, rate_percentile >= 0.5 AS is_more_collaborative FROM ranked
