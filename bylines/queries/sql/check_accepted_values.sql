SELECT 'institution' AS check_name, institution_sid AS found_value, count(*) AS row_count,
    institution_sid IN (SELECT institution_sid FROM dim_institution) AS is_accepted
FROM collaboration_flags GROUP BY institution_sid
UNION ALL
SELECT 'language', declared, count(*), declared = 'en'
FROM (SELECT record ->> 'language' AS declared FROM member_articles)
WHERE declared IS NOT NULL GROUP BY declared
