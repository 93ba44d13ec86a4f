SELECT article_doi, published_date, index_date, publication_date FROM current_versions
