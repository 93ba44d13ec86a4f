WITH people AS (
    SELECT article_sid, sum(1 / (1 + prior_count)) AS impact,
        count(DISTINCT author_sid) FILTER (prior_count = 0) AS fresh,
        count(DISTINCT author_sid) AS total
    FROM author_pair_history WHERE collaborator_sid < author_sid GROUP BY article_sid
),
places AS (
    SELECT article_sid, sum(1 / (1 + prior_count)) AS impact,
        count(DISTINCT institution_sid) FILTER (prior_count = 0) AS fresh,
        count(DISTINCT institution_sid) AS total
    FROM institution_pair_history WHERE collaborator_institution_sid < institution_sid
    GROUP BY article_sid
)
SELECT article_sid, people.impact AS author_impact, places.impact AS institution_impact,
    people.fresh AS new_authors, coalesce(places.fresh, 0) AS new_institutions,
    people.total AS total_authors, coalesce(places.total, 0) AS total_institutions,
    people.impact * (1 + places.impact) / (people.total - people.fresh + 1) AS novelty_index
FROM people LEFT JOIN places USING (article_sid)
