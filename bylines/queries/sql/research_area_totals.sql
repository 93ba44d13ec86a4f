WITH articles AS (
    SELECT article_sid, cited_count, is_external, list(nullif(author_sid, 'n/a')) AS people
    FROM collaboration_flags GROUP BY ALL
),
nodes AS (
    SELECT md5(article_doi) AS article_sid,
        unnest(['area', 'subbranch', 'branch', 'all']) AS tree_level,
        unnest([area_code, subbranch_code, branch_code, 'all']) AS node_code
    FROM classify_research_area JOIN research_areas USING (area_code)
)
SELECT tree_level, node_code, count(*) AS article_count,
    CAST(list_unique(flatten(list(people))) AS BIGINT) AS author_count,
    avg(is_external::INT) AS external_share,
    CAST(coalesce(sum(cited_count), 0) AS BIGINT) AS citations
FROM nodes JOIN articles USING (article_sid) GROUP BY tree_level, node_code
