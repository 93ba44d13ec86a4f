SELECT DISTINCT md5(entry.article_doi) AS citing_sid, cited.article_sid AS cited_sid
FROM article_references entry JOIN member_articles cited ON cited.article_doi = lower(ref_doi)
WHERE entry.article_doi <> cited.article_doi
