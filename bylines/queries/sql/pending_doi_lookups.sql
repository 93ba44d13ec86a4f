SELECT doi FROM select_member_articles EXCEPT SELECT doi FROM doi_lookups
