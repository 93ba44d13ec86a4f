SELECT article_doi, article_sid, md5(listed.area_code) AS research_area_sid
FROM classify_research_area
LEFT JOIN member_articles USING (article_doi)
LEFT JOIN research_areas listed USING (area_code)
