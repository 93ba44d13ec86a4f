SELECT article_doi, article_sid, CAST(author_index AS INT) AS author_index, author_full_name,
    orcid_id,
    CASE WHEN author_full_name = '' THEN 'n/a'
         ELSE md5(concat(author_full_name, orcid_id)) END AS author_sid,
    affiliation_name, member_sid, cited_count, publication_date, index_date
FROM version_affiliations
WHERE year(index_date) = 2023 AND month(index_date) = 3
