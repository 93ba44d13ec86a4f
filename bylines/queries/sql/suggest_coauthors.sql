SELECT a AS author_sid,
    CAST(row_number() OVER (PARTITION BY a ORDER BY shared_coauthors DESC, c) AS INT)
        AS suggestion_rank,
    c AS candidate_sid, shared_coauthors
FROM shared_coauthor_counts pair
WHERE a IN (SELECT author_sid FROM collaboration_flags JOIN institutions USING (institution_sid))
  AND NOT EXISTS (SELECT 1 FROM named_links link WHERE link.a = pair.a AND link.b = pair.c)
QUALIFY suggestion_rank <= 5
