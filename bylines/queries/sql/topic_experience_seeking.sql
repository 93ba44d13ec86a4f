WITH people AS (
    SELECT DISTINCT article_sid, author_sid, publication_date, research_area_sid
    FROM authorships JOIN member_areas USING (article_sid) WHERE NOT is_sole
),
counted AS (
    SELECT article_sid, author_sid,
        rank() OVER (PARTITION BY author_sid, research_area_sid ORDER BY publication_date) - 1
            AS own
    FROM people
),
compared AS (
    SELECT *, count(*) OVER team AS n, sum(own) OVER team - own * count(*) OVER team AS shortfall
    FROM counted WINDOW team AS (PARTITION BY article_sid)
)
SELECT article_sid, author_sid, own AS topic_experience, avg(own) OVER team AS avg_experience,
    stddev_samp(own) OVER team AS std_experience,
    CASE WHEN n > 1 THEN shortfall > 0
        AND shortfall * shortfall * (n - 1) > 4 * sum(shortfall * shortfall) OVER team
    END AS is_seeking
FROM compared WINDOW team AS (PARTITION BY article_sid)
