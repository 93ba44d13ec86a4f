SELECT * FROM institutions
UNION ALL SELECT 'n/a', 'n/a', 'n/a', 'n/a', 'n/a', 'n/a'
UNION ALL SELECT 'OTHER', 'Other Institutions', 'Other Institutions', 'n/a', 'n/a', 'n/a'
