SELECT article_doi, index_date, publication_date, cited_count, md5(record_json) AS record_md5
FROM current_versions
