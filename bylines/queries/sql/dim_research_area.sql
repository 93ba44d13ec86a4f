SELECT md5(area_code) AS research_area_sid, branch_code, branch_name, subbranch_code,
    subbranch_name, area_code, area_name
FROM research_areas
UNION ALL SELECT 'n/a', 'n/a', 'n/a', 'n/a', 'n/a', 'n/a', 'n/a'
