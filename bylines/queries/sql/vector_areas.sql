-- The winning area of every distinct usable article vector.
WITH asked AS (SELECT DISTINCT name, embedding FROM usable_vectors WHERE side = 'article'),
voters AS (
    SELECT asked.name AS article_doi, asked.embedding, exemplar.name AS area_code,
        row_number() OVER (PARTITION BY asked.name, asked.embedding ORDER BY
            round(list_cosine_similarity(asked.embedding, exemplar.embedding), 9) DESC,
            exemplar.name) AS place
    FROM asked JOIN usable_vectors exemplar ON exemplar.side = 'exemplar'
    QUALIFY place <= 5
)
SELECT article_doi, embedding, area_code, CAST(count(*) AS INT) AS votes
FROM voters GROUP BY article_doi, embedding, area_code
QUALIFY row_number() OVER (PARTITION BY article_doi, embedding ORDER BY votes DESC, min(place)) = 1
