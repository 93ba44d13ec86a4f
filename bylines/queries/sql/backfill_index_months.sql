SELECT CAST(date_trunc('month', index_date) AS DATE) AS index_month, count(*) AS row_count,
    count(DISTINCT article_doi) AS article_count, count(member_sid) AS member_rows
FROM version_affiliations
WHERE year(index_date) BETWEEN 2021 AND 2024
GROUP BY index_month
