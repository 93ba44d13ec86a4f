WITH arrivals AS (
    SELECT year(loaded_at) AS delivery_year, article_doi, count(*) AS delivered
    FROM article_versions GROUP BY ALL
),
compared AS (
    SELECT delivery_year, delivered,
        max((index_date, record_json)) FILTER (year(loaded_at) < delivery_year) AS held,
        max((index_date, record_json)) FILTER (year(loaded_at) <= delivery_year) AS kept
    FROM arrivals JOIN article_versions USING (article_doi)
    GROUP BY delivery_year, article_doi, delivered
),
counts AS (
    SELECT CAST(delivery_year AS INT) AS delivery_year, CAST(sum(delivered) AS BIGINT) AS delivered,
        count(*) FILTER (held IS NULL) AS inserted, count(*) FILTER (held <> kept) AS updated,
        count(*) FILTER (held = kept) AS unchanged
    FROM compared GROUP BY ALL
)
SELECT *, CAST(sum(inserted) OVER (ORDER BY delivery_year) AS BIGINT) AS table_rows FROM counts
