SELECT article_sid, research_area_sid, count(*) OVER (PARTITION BY research_area_sid) AS area_size
FROM article_research_area WHERE article_sid IS NOT NULL AND research_area_sid IS NOT NULL
