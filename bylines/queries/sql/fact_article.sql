WITH teams AS (
    SELECT article_sid, publication_date, is_sole, is_internal, is_external,
        is_member_collaboration,
        min(author_sid) FILTER (is_first_author) AS author_sid,
        count(DISTINCT nullif(author_sid, 'n/a')) AS author_count,
        count(DISTINCT nullif(institution_sid, 'n/a')) AS institution_count,
        bool_or(is_new_author_collaboration AND 'n/a' NOT IN (author_sid, institution_sid))
            AS is_new_author_collaboration,
        bool_or(is_new_institution_collaboration AND 'n/a' NOT IN (author_sid, institution_sid))
            AS is_new_institution_collaboration,
        sum(article_citations) AS citations,
        sum(author_citations) / count(DISTINCT author_sid) ** 2 AS per_head
    FROM resolved_collaborations
    JOIN resolved_new_collaboration_flags
        USING (article_sid, author_sid, institution_sid, publication_date)
    JOIN resolved_citation_attribution USING (article_sid, author_sid, institution_sid)
    WHERE publication_date >= DATE '2000-01-01'
    GROUP BY ALL
),
averages AS (
    SELECT article_sid, avg(previous_article_count) AS avg_previous_article_count,
        avg(previous_member_count) AS avg_previous_member_count
    FROM resolved_author_experience GROUP BY article_sid
)
SELECT article_sid, publication_date, coalesce(novelty_index, 0) AS novelty_index,
    coalesce(collaboration_duration, 0) AS collaboration_duration,
    coalesce(collaboration_rate, 0) AS lead_collaboration_rate,
    previous_article_count AS lead_previous_article_count,
    previous_member_count AS lead_previous_member_count,
    avg_previous_article_count, avg_previous_member_count, per_head AS avg_author_citations,
    coalesce(per_head / area_size, 0) AS avg_normalized_author_citations,
    is_new_author_collaboration, is_new_institution_collaboration, author_count, institution_count,
    is_sole, is_internal, is_external, is_member_collaboration,
    CAST(coalesce(citations, 0) AS BIGINT) AS article_citations,
    coalesce(citations / area_size, 0) AS normalized_article_citations, cited_member_count,
    coalesce(collaboration_continuation, 0) AS collaboration_continuation,
    md5(article_sid) AS pk_article
FROM teams
JOIN averages USING (article_sid)
JOIN cited_member_count USING (article_sid)
JOIN resolved_author_experience USING (article_sid, author_sid)
LEFT JOIN resolved_author_collaborativeness USING (author_sid)
LEFT JOIN resolved_novelty_index USING (article_sid)
LEFT JOIN resolved_partnership_spans USING (article_sid)
LEFT JOIN member_areas USING (article_sid)
