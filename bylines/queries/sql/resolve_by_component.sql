WITH known AS (
    SELECT author_sid, orcid_id FROM author_names
    UNION SELECT old_author_sid, orcid_id FROM resolve_by_shared_work
),
supported AS (
    SELECT author_sid, orcid_id, count(*) OVER (PARTITION BY component_sid, orcid_id) AS support
    FROM known JOIN author_components USING (author_sid)
    WHERE orcid_id IS NOT NULL
)
SELECT DISTINCT ON (author_sid) author_sid AS old_author_sid,
    md5(coalesce(orcid_id, component_sid)) AS new_author_sid, orcid_id, support
FROM author_components LEFT JOIN supported USING (author_sid)
ORDER BY author_sid, support DESC, orcid_id DESC
