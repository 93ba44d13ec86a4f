SELECT affiliation_name, member_sid, member_sid IS NOT NULL AS is_member,
    count(DISTINCT article_doi) AS article_count
FROM version_affiliations WHERE affiliation_name IS NOT NULL
GROUP BY ALL
