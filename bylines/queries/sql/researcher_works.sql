-- A list is unnested together with itself, so that a lone object counts as its own entry.
WITH listed AS (
    SELECT orcid_id, record -> '$.activities-summary.works.group' AS works FROM api_researchers
    UNION ALL
    SELECT orcid_id, record -> '$.activities:activities-summary.activities:works.activities:group'
    FROM dump_researchers
),
claimed AS (
    SELECT orcid_id, unnest(list_append(json_extract(works, '$[*]'), works)) AS work FROM listed
),
parts AS (
    SELECT orcid_id, CAST(work ->> '$.last-modified-date.value' AS BIGINT) AS modified_ms,
        coalesce(work -> '$.external-ids.external-id',
                 work -> '$.common:external-ids.common:external-id') AS ids,
        coalesce(work -> '$.work-summary', work -> '$.work:work-summary') AS summaries
    FROM claimed
),
by_id AS (SELECT *, unnest(list_append(json_extract(ids, '$[*]'), ids)) AS id FROM parts),
by_summary AS (
    SELECT orcid_id, modified_ms,
        coalesce(id ->> '$.external-id-value', id ->> '$.common:external-id-value') AS id_value,
        unnest(CASE WHEN json_array_length(summaries) > 0
                    THEN json_extract(summaries, '$[*]') ELSE [summaries] END) AS s
    FROM by_id
    WHERE coalesce(id ->> '$.external-id-type', id ->> '$.common:external-id-type') = 'doi'
),
dated AS (
    SELECT *, list_transform(['year', 'month', 'day'], lambda part: coalesce(
        s ->> ('$.publication-date.' || part || '.value'),
        s ->> ('$.common:publication-date.common:' || part))) AS ymd
    FROM by_summary
)
SELECT DISTINCT orcid_id,
    lower(regexp_extract(id_value, '10\.\d{4,9}/[A-Za-z0-9._;()/:-]+')) AS article_doi,
    coalesce(s ->> '$.title.translated-title.value', s ->> '$.title.title.value',
             s ->> '$.work:title.translated-title', s ->> '$.work:title.common:title') AS title,
    TRY_CAST(ymd[1] || '-' || coalesce(ymd[2] || '-' || coalesce(ymd[3], '1'), '1-1') AS DATE)
        AS publication_date,
    coalesce(s ->> '$.type', s ->> '$.work:type') AS work_type,
    coalesce(s ->> '$.url.value', s ->> '$.common:url') AS url,
    coalesce(s ->> '$.journal-title.value', s ->> '$.work:journal-title') AS journal_title,
    CAST(coalesce(
        epoch_ms(modified_ms),
        timezone('UTC', TRY_CAST(s ->> '$.common:last-modified-date' AS TIMESTAMPTZ))
    ) AS DATE) AS last_modified
FROM dated WHERE article_doi <> ''
