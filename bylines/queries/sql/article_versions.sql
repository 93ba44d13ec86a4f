-- Every readable delivery, with its dates and cited count.
WITH readable AS (
    SELECT *, lower(doi) AS article_doi, CAST(record_json AS JSON) AS record
    FROM article_records
    WHERE CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT' END
),
dated AS (
    SELECT *, list_transform(
        json_extract(record, ['published', 'indexed', 'posted', 'accepted', 'submitted',
                              'reviewed', 'assertion']),
        lambda stated: coalesce(
            CAST(timezone('UTC', TRY_CAST(stated ->> 'date-time' AS TIMESTAMPTZ)) AS DATE),
            CAST(epoch_ms(TRY_CAST(stated ->> 'timestamp' AS BIGINT)) AS DATE),
            TRY_CAST((stated ->> '$.date-parts[0][0]')
                || '-' || coalesce(stated ->> '$.date-parts[0][1]', '1')
                || '-' || coalesce(stated ->> '$.date-parts[0][2]', '1') AS DATE),
            DATE '2030-01-01')) AS days
    FROM readable
)
SELECT row_number() OVER (ORDER BY doi, record_json, loaded_at, publisher_id) AS version_id,
    doi, article_doi, md5(article_doi) AS article_sid, publisher_id, loaded_at, record_json, record,
    days[1] AS published_date, days[2] AS index_date, list_min(days) AS publication_date,
    TRY_CAST(regexp_extract(record ->> 'is-referenced-by-count', '^-?[0-9]+$') AS BIGINT)
        AS cited_count
FROM dated
