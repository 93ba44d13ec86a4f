-- One row per delivery, author entry and affiliation entry; an empty list counts as one.
WITH listed AS (
    SELECT *, json_extract(record, '$.author[*]') AS authors FROM article_versions
),
entries AS (
    SELECT * EXCLUDE (record, record_json, authors),
        unnest(range(len(authors))) AS author_index, unnest(authors) AS author, unnest([0]) AS one
    FROM listed
),
flat AS (
    SELECT * EXCLUDE (one),
        concat((author ->> 'given') || ' ', author ->> 'family') AS author_full_name,
        nullif(regexp_extract(author ->> 'ORCID', '\d{4}-\d{4}-\d{4}-\d{4}'), '') AS orcid_id,
        unnest(json_extract(author, '$.affiliation[*]')) ->> 'name' AS affiliation_name,
        unnest([0]) AS one
    FROM entries
)
SELECT *,
    CASE WHEN author_full_name = '' THEN 'n/a'
         ELSE md5(coalesce(orcid_id, author_full_name)) END AS author_sid,
    (SELECT min(institution_sid) FROM institutions
     WHERE contains(lower(affiliation_name), lower(institution_name))
        OR contains(lower(affiliation_name), lower(pretty_name))) AS member_sid
FROM flat
