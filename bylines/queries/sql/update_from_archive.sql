-- The authorships are worked out in full after each year's delivery, and the states compared.
WITH deliveries AS (
    SELECT delivery_year, lead(delivery_year) OVER (ORDER BY delivery_year) AS next_year
    FROM (SELECT DISTINCT CAST(year(loaded_at) AS INT) AS delivery_year FROM article_versions)
),
held AS (
    SELECT delivery_year, next_year, version_id
    FROM deliveries JOIN article_versions ON year(loaded_at) <= delivery_year
    QUALIFY row_number() OVER (
        PARTITION BY delivery_year, article_doi ORDER BY index_date DESC, record_json DESC) = 1
),
seats AS (
    SELECT delivery_year, next_year, article_sid, author_sid,
        coalesce(member_sid, if(affiliation_name IS NULL, 'n/a', 'OTHER')) AS institution_sid,
        publication_date, cited_count, member_sid, bool_or(author_index = 0) AS is_first_author
    FROM held JOIN version_affiliations USING (version_id) GROUP BY ALL
),
sized AS (
    SELECT *, count(DISTINCT author_sid) OVER team AS people,
        count(DISTINCT institution_sid) OVER team AS places,
        count(DISTINCT member_sid) OVER team AS members
    FROM seats WINDOW team AS (PARTITION BY delivery_year, article_sid)
),
states AS (
    SELECT delivery_year, next_year, article_sid, author_sid, institution_sid, struct_pack(
        publication_date, cited_count, is_sole := people = 1,
        is_internal := people > 1 AND places = 1, is_external := people > 1 AND places > 1,
        is_member_collaboration := people > 1 AND members > 1, is_first_author) AS facts
    FROM sized WHERE members > 0
)
SELECT delivery_year, article_sid, author_sid, institution_sid,
    CASE WHEN was.facts IS NULL THEN 'added' WHEN states.facts IS NULL THEN 'removed'
         ELSE 'changed' END AS change_kind,
    unnest(coalesce(states.facts, was.facts))
FROM states
FULL JOIN (SELECT * REPLACE (next_year AS delivery_year) FROM states) AS was
    USING (delivery_year, article_sid, author_sid, institution_sid)
WHERE delivery_year IS NOT NULL AND was.facts IS DISTINCT FROM states.facts
