WITH stated AS (
    SELECT orcid_id,
        record ->> '$.person.name.given-names.value' AS given_name,
        record ->> '$.person.name.family-name.value' AS family_name,
        record ->> '$.orcid-identifier.uri' AS url,
        record ->> '$.preferences.locale' AS locale,
        epoch_ms(CAST(record ->> '$.history.last-modified-date.value' AS BIGINT)) AS modified,
        record ->> '$.history.creation-method' AS creation_method,
        record ->> '$.history.verified-email' AS verified,
        record -> '$.person.keywords.keyword' AS tags
    FROM api_researchers
    UNION ALL
    SELECT orcid_id,
        record ->> '$.person:person.person:name.personal-details:given-names',
        record ->> '$.person:person.person:name.personal-details:family-name',
        record ->> '$.common:orcid-identifier.common:uri',
        record ->> '$.preferences:preferences.preferences:locale',
        timezone('UTC',
            TRY_CAST(record ->> '$.history:history.common:last-modified-date' AS TIMESTAMPTZ)),
        record ->> '$.history:history.history:creation-method',
        record ->> '$.history:history.history:verified-email',
        record -> '$.person:person.keyword:keywords'
    FROM dump_researchers
)
SELECT DISTINCT orcid_id, given_name, family_name, given_name || ' ' || family_name AS full_name,
    url, locale, CAST(modified AS DATE) AS last_modified, creation_method,
    CASE verified WHEN 'true' THEN true WHEN 'false' THEN false END AS is_verified,
    list_aggregate(list_append(tags ->> '$[*].content', tags ->> '$.content'), 'string_agg', ',')
        AS keywords
FROM stated
