-- The current record of each article.
SELECT * FROM article_versions
QUALIFY row_number() OVER (
    PARTITION BY article_doi ORDER BY index_date DESC, record_json DESC, version_id) = 1
