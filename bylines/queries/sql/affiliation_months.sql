WITH calendar AS (
    SELECT CAST(range AS DATE) AS covered
    FROM range(DATE '1900-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
),
debuts AS (SELECT orcid_id, min(publication_date) AS debut FROM researcher_works GROUP BY orcid_id)
SELECT DISTINCT md5(orcid_id) AS author_sid, member_sid AS institution_sid,
    CAST(date_trunc('month', covered) AS DATE) AS month_start
FROM researcher_employments
JOIN debuts USING (orcid_id)
JOIN calendar ON covered BETWEEN greatest(debut, start_date)
    AND CAST(coalesce(end_date, DATE '2025-01-01') + INTERVAL 12 MONTH AS DATE)
WHERE member_sid IS NOT NULL AND debut IS NOT NULL
