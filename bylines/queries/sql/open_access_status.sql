SELECT doi AS article_doi, coalesce(pdf_url, 'n/a') AS pdf_url,
    coalesce(is_oa, false) AS is_open_access
FROM open_access_answers
