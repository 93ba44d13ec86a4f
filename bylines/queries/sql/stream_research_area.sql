SELECT DISTINCT article_doi, area_code FROM vector_areas
