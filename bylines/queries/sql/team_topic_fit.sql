WITH fits AS (
    SELECT article_sid, own.author_sid, avg(list_cosine_similarity(own.profile, other.profile)) fit
    FROM topic_profiles AS own JOIN topic_profiles AS other USING (article_sid, is_past)
    WHERE is_past AND own.author_sid != other.author_sid
    GROUP BY ALL
)
SELECT article_sid, count(*) AS profiled_authors, avg(fit) AS topic_fit, min(fit) AS lowest_fit
FROM fits
GROUP BY ALL
