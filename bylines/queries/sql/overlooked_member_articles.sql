SELECT article_doi, institution_sid, article.publication_date,
    count(DISTINCT orcid_id) AS researcher_count
FROM article_dates article
JOIN researcher_works USING (article_doi)
JOIN affiliation_months
    ON author_sid = md5(orcid_id) AND month_start = date_trunc('month', article.publication_date)
WHERE article_doi NOT IN (SELECT article_doi FROM member_articles)
GROUP BY ALL
