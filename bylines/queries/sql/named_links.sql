SELECT * FROM coauthor_links WHERE 'n/a' NOT IN (a, b)
