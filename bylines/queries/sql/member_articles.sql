SELECT * FROM current_versions WHERE version_id IN (SELECT version_id FROM member_versions)
