WITH pointers AS (
    SELECT article_doi, lower(ref_doi) AS cited_doi FROM article_references
    UNION
    SELECT entry.article_doi, cited.article_doi
    FROM article_references entry JOIN article_attributes cited ON cited.title = ref_article_title
    WHERE NOT EXISTS (SELECT 1 FROM member_articles found WHERE found.article_doi = lower(ref_doi))
),
citers AS (
    SELECT cited_doi, publication_date AS cited_on
    FROM pointers JOIN member_articles USING (article_doi) WHERE article_doi <> cited_doi
)
SELECT article_sid, count(cited_on) AS citing_member_count, min(cited_on) AS first_cited_date
FROM member_articles LEFT JOIN citers ON cited_doi = article_doi
GROUP BY article_sid
