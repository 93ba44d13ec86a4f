-- The columns of the collaboration fact that do not depend on the learned language.
SELECT article_sid, author_sid, institution_sid,
    coalesce(research_area_sid, 'n/a') AS research_area_sid,
    md5(['Early-career author', 'Mid-career author', 'Experienced author'][
        1 + (previous_article_count >= 3)::INT + (previous_article_count >= 10)::INT
    ]) AS author_experience_sid,
    md5(['Sole-author publication', 'Internal collaboration', 'External collaboration'][
        list_position([is_sole, is_internal, true], true)
    ]) AS collaboration_type_sid,
    md5(['New partnership', 'Extended collaboration', 'Long-term collaboration'][
        1 + coalesce((collaboration_duration >= 3)::INT + (collaboration_duration >= 10)::INT, 0)
    ]) AS collaboration_duration_sid,
    publication_date,
    coalesce(article_citations, 0) AS article_citations, author_citations, institution_citations,
    coalesce(normalized_article_citations, 0) AS normalized_article_citations,
    coalesce(normalized_author_citations, 0) AS normalized_author_citations,
    coalesce(normalized_institution_citations, 0) AS normalized_institution_citations,
    is_sole, is_internal, is_external, is_member_collaboration,
    is_new_author_collaboration AND 'n/a' NOT IN (author_sid, institution_sid)
        AS is_new_author_collaboration,
    is_new_institution_collaboration AND 'n/a' NOT IN (author_sid, institution_sid) AND is_external
        AS is_new_institution_collaboration,
    is_first_author AND author_sid <> 'n/a' AS is_first_author,
    coalesce(is_seeking, false) AS is_seeking,
    md5(article_sid || author_sid || institution_sid) AS pk_collaboration
FROM resolved_collaborations
JOIN resolved_new_collaboration_flags
    USING (article_sid, author_sid, institution_sid, publication_date)
JOIN resolved_citation_attribution USING (article_sid, author_sid, institution_sid)
JOIN resolved_author_experience USING (article_sid, author_sid)
LEFT JOIN resolved_normalized_citations USING (article_sid, author_sid, institution_sid)
LEFT JOIN resolved_topic_experience_seeking USING (article_sid, author_sid)
LEFT JOIN resolved_partnership_spans USING (article_sid)
LEFT JOIN member_areas USING (article_sid)
