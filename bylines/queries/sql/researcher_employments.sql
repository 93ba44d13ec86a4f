-- A list is unnested together with itself, so that a lone object counts as its own entry.
WITH listed AS (
    SELECT orcid_id, record -> '$.activities-summary.employments.affiliation-group' AS entries
    FROM api_researchers
    UNION ALL
    SELECT orcid_id, record -> '$.activities:activities-summary.activities:employments'
        -> '$.activities:affiliation-group'
    FROM dump_researchers
),
grouped AS (
    SELECT orcid_id, unnest(list_append(json_extract(entries, '$[*]'), entries)) AS entry
    FROM listed
),
jobs AS (
    SELECT orcid_id, unnest(list_concat(
        json_extract(entry, '$.summaries[*].employment-summary'),
        json_extract(entry, ['$.summaries.employment-summary', '$.employment:employment-summary'])
    )) AS job
    FROM grouped
),
unprefixed AS (SELECT orcid_id, CAST(replace(job, '"common:', '"') AS JSON) AS job FROM jobs),
stated AS (
    SELECT orcid_id,
        job ->> '$.organization.name' AS organization,
        job ->> '$.department-name' AS department,
        job ->> '$.role-title' AS role_title,
        job ->> '$.organization.address.city' AS city,
        job ->> '$.organization.address.region' AS region,
        concat(organization, department, role_title, city, region,
            job ->> '$.organization.address.country', job ->> '$.url.value',
            CASE WHEN json_type(job, '$.url') = 'VARCHAR' THEN job ->> '$.url' END) AS description,
        list_transform(
            json_extract(job, ['$.start-date.year', '$.start-date.month', '$.start-date.day',
                               '$.end-date.year', '$.end-date.month', '$.end-date.day']),
            lambda part: part ->> if(json_type(part) = 'OBJECT', '$.value', '$')) AS parts
    FROM unprefixed
)
SELECT DISTINCT orcid_id, md5(description) AS employment_sid,
    (SELECT min(institution_sid) FROM institutions
     WHERE contains(lower(concat(organization, ',', department)), lower(institution_name))
        OR contains(lower(concat(organization, ',', department)), lower(pretty_name))
    ) AS member_sid,
    organization, department, role_title, city, region,
    TRY_CAST(parts[1] || '-' || coalesce(parts[2] || '-' || coalesce(parts[3], '1'), '1-1') AS DATE)
        AS start_date,
    TRY_CAST(parts[4] || '-' || coalesce(parts[5] || '-' || coalesce(parts[6], '1'), '1-1') AS DATE)
        AS end_date
FROM stated WHERE description <> ''
