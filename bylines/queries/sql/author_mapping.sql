-- What becomes of each printed author on each article.
SELECT article_sid, old_author_sid,
    coalesce(work.new_author_sid, component.new_author_sid, old_author_sid) AS author_sid,
    CASE WHEN work.new_author_sid IS NOT NULL THEN work.orcid_id
         WHEN component.new_author_sid IS NOT NULL THEN component.orcid_id
         WHEN old_author_sid <> 'n/a' THEN (
             SELECT max(orcid_id) FROM author_names printed
             WHERE printed.author_sid = work.old_author_sid)
    END AS orcid_id
FROM resolve_by_shared_work work LEFT JOIN resolve_by_component component USING (old_author_sid)
