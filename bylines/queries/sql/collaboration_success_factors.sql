WITH numbers AS (
    SELECT article_sid, year(publication_date) AS published,
        round(CAST(COLUMNS(* EXCLUDE (article_sid, publication_date, pk_article)) AS DOUBLE), 9)
    FROM fact_article
),
measures AS (
    SELECT *,
        name IN ('article_citations', 'normalized_article_citations', 'cited_member_count',
                 'collaboration_continuation') AS is_target,
        rank() OVER (PARTITION BY name ORDER BY number)
            + (count(*) OVER (PARTITION BY name, number) - 1) / 2 AS place,
        if(count(DISTINCT number) OVER cohort > 1, number - avg(number) OVER cohort, 0) AS excess
    FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (article_sid, published))
          INTO NAME name VALUE number)
    WINDOW cohort AS (PARTITION BY name, published)
)
SELECT x.name AS feature_name, y.name AS target_name, count(*) AS article_count,
    nullif(corr(x.number, y.number), 'nan') AS correlation,
    nullif(corr(x.place, y.place), 'nan') AS rank_correlation,
    nullif(corr(x.excess, y.excess), 'nan') AS within_year_correlation
FROM measures AS x JOIN measures AS y USING (article_sid)
WHERE y.is_target AND NOT x.is_target
GROUP BY x.name, y.name
