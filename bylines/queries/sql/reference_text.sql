SELECT article_doi, string_agg(concat_ws(', ',
    'DOI:' || nullif(ref_doi, ''),
    'issn:' || nullif(ref_issn, ''),
    'Issue:' || nullif(ref_issue, ''),
    'Key:' || nullif(ref_key, ''),
    'Series title:' || nullif(ref_series_title, ''),
    'ISBN type:' || nullif(ref_isbn_type, ''),
    'DOI asserted by:' || nullif(ref_doi_asserted_by, ''),
    'First page:' || nullif(ref_first_page, ''),
    'ISBN:' || nullif(ref_isbn, ''),
    'Component:' || nullif(ref_component, ''),
    'Article title:' || nullif(ref_article_title, ''),
    'Volume title:' || nullif(ref_volume_title, ''),
    'Volume:' || nullif(ref_volume, ''),
    'Author:' || nullif(ref_author, ''),
    'Year:' || nullif(ref_year, ''),
    'Unstructured:' || nullif(ref_unstructured, ''),
    'Edition:' || nullif(ref_edition, ''),
    'Journaltitle:' || nullif(ref_journal_title, ''),
    'ISSN type:' || nullif(ref_issn_type, '')
), chr(10) ORDER BY reference_index) AS references_text
FROM article_references GROUP BY article_doi
