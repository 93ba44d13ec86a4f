WITH chosen AS (
    SELECT md5(article_doi) AS article_sid, candidate.author_sid, candidate.orcid_id
    FROM match_by_shared_work candidate
    JOIN researcher_profiles profile ON profile.orcid_id = candidate.orcid_id
    JOIN author_names printed ON printed.author_sid = candidate.author_sid
    JOIN name_initials x ON x.name = full_name
    JOIN name_initials y ON y.name = author_full_name
    WHERE own_orcid_id IS NULL
      AND (list_has_all(x.initials, y.initials) OR list_has_all(y.initials, x.initials))
    QUALIFY rank() OVER (PARTITION BY article_doi, candidate.author_sid
        ORDER BY distance, article_count DESC, last_modified DESC NULLS LAST) = 1
)
SELECT DISTINCT article_sid, author_sid AS old_author_sid, md5(orcid_id) AS new_author_sid, orcid_id
FROM collaboration_flags LEFT JOIN chosen USING (article_sid, author_sid)
