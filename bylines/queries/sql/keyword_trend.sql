WITH dated AS (
    SELECT article_sid, year(publication_date) AS published, keywords,
        list_distinct(regexp_extract_all(lower(embedding_input), '\p{L}{3,}')) AS words
    FROM member_articles
    JOIN article_text_inputs USING (article_doi) JOIN fill_article_keywords USING (article_doi)
),
uses AS (
    SELECT published AS used, unnest(words) AS word FROM dated
),
counts AS (
    SELECT article_sid, keyword, place,
        (SELECT count(*) FROM uses WHERE word = keyword AND own - used IN (1, 2, 3)) AS recent,
        (SELECT count(*) FROM uses WHERE word = keyword AND own - used IN (4, 5, 6)) AS earlier,
        (SELECT count(*) FROM dated WHERE own - published IN (1, 2, 3)) AS all_recent,
        (SELECT count(*) FROM dated WHERE own - published IN (4, 5, 6)) AS all_earlier
    FROM (SELECT article_sid, published AS own, unnest(keywords) AS keyword,
              generate_subscripts(keywords, 1) AS place FROM dated)
),
trends AS (
    SELECT *, CASE WHEN all_recent > 0 AND all_earlier > 0 AND recent + earlier > 0
        THEN (recent / all_recent - earlier / all_earlier)
           / (recent / all_recent + earlier / all_earlier) END AS trend
    FROM counts
)
SELECT article_sid, CAST(count(trend) AS INT) AS trend_count, avg(trend) AS keyword_trend,
    coalesce(list(keyword ORDER BY place) FILTER (recent * all_earlier > earlier * all_recent), [])
        AS rising_keywords
FROM trends GROUP BY article_sid
