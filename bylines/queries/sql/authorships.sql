SELECT * FROM collaboration_flags
