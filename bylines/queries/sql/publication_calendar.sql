WITH dated AS (
    SELECT * REPLACE (nullif(publication_date, DATE '2030-01-01') AS publication_date)
    FROM collaboration_flags
), calendar AS (
    SELECT CAST(unnest(generate_series(
        make_date(least(year(min(publication_date)), 1970), 1, 1),
        make_date(greatest(year(max(publication_date)), 2034), 12, 31),
        INTERVAL 1 DAY
    )) AS DATE) AS publication_date
    FROM dated
)
SELECT coalesce(year(publication_date) || ' W' || strftime(publication_date, '%U')::INT, 'n/a')
        AS year_week_name,
    min(publication_date) AS first_day,
    count(DISTINCT article_sid) AS article_count,
    count(DISTINCT article_sid) FILTER (is_sole) AS sole_count,
    count(DISTINCT article_sid) FILTER (is_internal) AS internal_count,
    count(DISTINCT article_sid) FILTER (is_external) AS external_count,
    count(DISTINCT article_sid) FILTER (is_member_collaboration) AS member_collaboration_count
FROM calendar FULL JOIN dated USING (publication_date)
GROUP BY year_week_name
