SELECT DISTINCT doi FROM member_versions
