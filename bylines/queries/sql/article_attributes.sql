SELECT article_sid, article_doi,
    record ->> 'URL' AS url,
    record ->> '$.funder[0].name' AS funder,
    record ->> '$.institution[0].name' AS institution,
    record ->> 'publisher' AS publisher,
    record ->> '$.title[0]' AS title,
    record ->> '$.short-title[0]' AS short_title,
    record ->> '$.subtitle[0]' AS subtitle,
    record ->> '$.original-title[0]' AS original_title,
    record ->> '$.container-title[0]' AS container_title,
    record ->> '$.short-container-title[0]' AS short_container_title,
    record ->> 'abstract' AS abstract,
    CASE WHEN json_type(record, '$.reference') = 'ARRAY'
         THEN CAST(json_array_length(record, '$.reference') AS INT) END AS reference_count,
    publication_date
FROM member_articles
