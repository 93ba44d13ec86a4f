SELECT article_sid,
    count(*) AS author_count,
    avg(list_cosine_similarity(vector, past.profile)) AS closeness_before,
    avg(list_cosine_similarity(vector, future.profile)) AS closeness_after,
    closeness_after - closeness_before AS direction_influence
FROM topic_seats
JOIN topic_profiles AS past USING (article_sid, author_sid)
JOIN topic_profiles AS future USING (article_sid, author_sid)
WHERE past.is_past AND NOT future.is_past AND vector IS NOT NULL
GROUP BY article_sid
