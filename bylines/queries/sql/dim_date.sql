WITH days AS (
    SELECT CAST(moment AS DATE) AS calendar_date, CAST(year(moment) AS INT) AS calendar_year,
        CAST(strftime(moment, '%U') AS INT) AS week
    FROM generate_series(DATE '1970-01-01', DATE '2034-12-31', INTERVAL 1 DAY) AS all_days(moment)
)
SELECT calendar_date, calendar_year, strftime(calendar_date, '%Y %B') AS year_month,
    year_month AS year_month_name, strftime(calendar_date, '%Y %m') AS year_month_no,
    CAST(calendar_year * 12 + month(calendar_date) - 1 AS INT) AS year_month_number,
    calendar_year || ' W' || week AS year_week_name, calendar_year || ' ' || week AS year_week,
    calendar_year * 52 + week - 1 AS year_week_number,
    (SELECT count(*) FROM member_articles WHERE publication_date = calendar_date) AS article_count
FROM days
