WITH tokens AS (
    SELECT article_doi, unnest(regexp_extract_all(lower(embedding_input), '\p{L}{3,}')) AS word
    FROM article_text_inputs
),
scored AS (
    SELECT article_doi, word, round(count(*) * ln(
        (SELECT count(*) FROM member_articles) / count(*) OVER (PARTITION BY word)), 9) AS score
    FROM tokens GROUP BY article_doi, word
)
SELECT article_doi, list(word ORDER BY score DESC, word)[1:5] AS keywords
FROM scored GROUP BY article_doi
