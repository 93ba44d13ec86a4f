SELECT DISTINCT author_sid, author_full_name, orcid_id FROM flatten_article_authors
