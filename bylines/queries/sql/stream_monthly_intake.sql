SELECT CAST(date_trunc('month', index_date) AS DATE) AS index_month,
    coalesce(publisher_id, -1) AS publisher_id, count(*) AS record_count,
    count(*) FILTER (loaded_at::DATE - index_date > 30) AS late_count,
    max(loaded_at::DATE) AS last_loaded_date
FROM article_versions GROUP BY ALL
