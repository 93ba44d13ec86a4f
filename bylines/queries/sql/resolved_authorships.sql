SELECT * FROM resolved_collaborations
