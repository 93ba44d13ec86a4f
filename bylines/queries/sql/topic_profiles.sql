WITH sums AS (
    SELECT own.article_sid, author_sid, other.publication_date < own.publication_date AS is_past,
        axis, sum(other.vector[axis]) AS total
    FROM topic_seats AS own JOIN topic_seats AS other USING (author_sid), range(1, 33) AS axes(axis)
    WHERE other.publication_date != own.publication_date AND other.vector IS NOT NULL
    GROUP BY ALL
)
SELECT article_sid, author_sid, is_past, list(total ORDER BY axis) AS profile
FROM sums
GROUP BY ALL
HAVING sqrt(sum(total * total)) >= 1e-9
