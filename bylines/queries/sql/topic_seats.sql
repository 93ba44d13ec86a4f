WITH vectors AS (
    SELECT md5(name) AS article_sid, max(embedding) AS vector
    FROM usable_vectors WHERE side = 'article' GROUP BY ALL
), units AS (
    SELECT article_sid, list_transform(vector, lambda x: x / sqrt(list_dot_product(vector, vector)))
        AS vector
    FROM vectors
)
SELECT DISTINCT article_sid, author_sid, publication_date, vector
FROM collaboration_flags LEFT JOIN units USING (article_sid)
WHERE author_sid != 'n/a'
