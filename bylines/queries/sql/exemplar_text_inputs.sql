WITH parsed AS (SELECT area_code, TRY_CAST(record_json AS JSON) AS record FROM area_exemplars)
SELECT DISTINCT area_code, record ->> '$.DOI' AS article_doi,
    format(E'query:\nTitle:{}\nAbstract:{}', coalesce(record ->> '$.title[0]', '/'),
        coalesce(record ->> '$.abstract', '/')) AS embedding_input
FROM parsed
