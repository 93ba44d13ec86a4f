SELECT author_sid, coalesce(orcid_id, 'n/a') AS orcid_id,
    if(author_full_name = '', 'n/a', author_full_name) AS author_full_name,
    author_sid IN (
        SELECT author_sid FROM resolved_collaborations JOIN institutions USING (institution_sid)
    ) AS is_member_author,
    author_sid IN (
        SELECT author_sid FROM fact_author_collaborativeness rated WHERE rated.is_more_collaborative
    ) AS is_more_collaborative
FROM resolved_authors
