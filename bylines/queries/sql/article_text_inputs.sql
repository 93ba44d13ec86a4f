SELECT article_doi,
    format(E'query:\nTitle:{}\nShort Title:{}\nSubtitle:{}\nAbstract:{}\nReferences:{}',
        coalesce(title, '/'), coalesce(short_title, '/'), coalesce(subtitle, '/'),
        coalesce(abstract, '/'), references_text) AS embedding_input,
    concat(title || chr(10), short_title || chr(10), subtitle || chr(10), abstract || chr(10))
        AS language_input
FROM article_attributes JOIN reference_text USING (article_doi)
