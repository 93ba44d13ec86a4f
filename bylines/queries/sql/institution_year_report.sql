WITH placed AS (
    SELECT institution_sid, article_sid, publication_date, cited_count, is_sole, is_internal,
        is_external, is_member_collaboration, list(nullif(author_sid, 'n/a')) AS people
    FROM collaboration_flags GROUP BY ALL
)
SELECT institution_sid, CAST(year(publication_date) AS INT) AS publication_year,
    count(*) AS article_count, CAST(list_unique(flatten(list(people))) AS BIGINT) AS author_count,
    count(*) FILTER (is_sole) AS sole_count, count(*) FILTER (is_internal) AS internal_count,
    count(*) FILTER (is_external) AS external_count,
    count(*) FILTER (is_member_collaboration) AS member_collaboration_count,
    CAST(coalesce(sum(cited_count), 0) AS BIGINT) AS citations
FROM placed GROUP BY institution_sid, publication_year
