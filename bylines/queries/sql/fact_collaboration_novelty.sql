SELECT DISTINCT article_sid, institution_sid, novelty_index, publication_date,
    md5(article_sid || institution_sid) AS pk_collaboration_novelty
FROM resolved_collaborations JOIN resolved_novelty_index USING (article_sid)
WHERE novelty_index IS NOT NULL AND NOT is_sole
