WITH vectors AS (
    SELECT 'article' AS side, lower(doi) AS name, embedding FROM article_vectors
    UNION ALL SELECT 'exemplar', area_code, embedding FROM exemplar_vectors
)
SELECT * FROM vectors
WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
  AND len(list_filter(embedding, lambda x: x <> 0)) > 0
