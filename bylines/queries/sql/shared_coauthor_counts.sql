SELECT x.a, y.b AS c, count(*) AS shared_coauthors
FROM named_links x JOIN named_links y ON x.b = y.a AND x.a <> y.b
GROUP BY ALL
