WITH pointers AS (
    SELECT entry.article_doi, cited.article_sid AS cited_sid
    FROM article_references entry JOIN article_attributes cited ON cited.article_doi = ref_doi
    UNION
    SELECT entry.article_doi, cited.article_sid
    FROM article_references entry JOIN article_attributes cited ON cited.title = ref_article_title
    WHERE NOT EXISTS (SELECT 1 FROM member_articles found WHERE found.article_doi = ref_doi)
)
SELECT article_sid, count(cited_sid) AS cited_member_count
FROM member_articles LEFT JOIN pointers USING (article_doi)
GROUP BY article_sid
