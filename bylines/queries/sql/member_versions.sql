-- The deliveries in which an affiliation names a member.
SELECT * FROM article_versions
WHERE version_id IN (SELECT version_id FROM version_affiliations WHERE member_sid IS NOT NULL)
