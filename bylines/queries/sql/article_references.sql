WITH listed AS (
    SELECT article_doi, json_extract(record, '$.reference[*]') AS entries FROM member_articles
),
flat AS (
    SELECT article_doi, unnest(range(len(entries))) AS place, unnest(entries) AS entry, unnest([0])
    FROM listed
)
SELECT article_doi, CAST(place AS INT) AS reference_index,
    entry ->> 'DOI' AS ref_doi,
    entry ->> 'ISSN' AS ref_issn,
    entry ->> 'issue' AS ref_issue,
    entry ->> 'key' AS ref_key,
    entry ->> 'series-title' AS ref_series_title,
    entry ->> 'isbn-type' AS ref_isbn_type,
    entry ->> 'doi-asserted-by' AS ref_doi_asserted_by,
    entry ->> 'first-page' AS ref_first_page,
    entry ->> 'ISBN' AS ref_isbn,
    entry ->> 'component' AS ref_component,
    entry ->> 'article-title' AS ref_article_title,
    entry ->> 'volume-title' AS ref_volume_title,
    entry ->> 'volume' AS ref_volume,
    entry ->> 'author' AS ref_author,
    entry ->> 'year' AS ref_year,
    entry ->> 'unstructured' AS ref_unstructured,
    entry ->> 'edition' AS ref_edition,
    entry ->> 'journal-title' AS ref_journal_title,
    entry ->> 'issn-type' AS ref_issn_type
FROM flat
