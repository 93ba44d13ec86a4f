SELECT md5(band_name) AS band_sid, *,
    (SELECT count(*) FROM fact_collaboration_without_relevance WHERE md5(band_name) IN (
        author_experience_sid, collaboration_duration_sid, collaboration_type_sid)) AS fact_rows
FROM (VALUES
    ('experience', 'Early-career author', NULL, 1),
    ('experience', 'Mid-career author', NULL, 2),
    ('experience', 'Experienced author', NULL, 3),
    ('duration', 'New partnership', NULL, 1),
    ('duration', 'Extended collaboration', NULL, 2),
    ('duration', 'Long-term collaboration', NULL, 3),
    ('type', 'Sole-author publication', 'Sole-author', 1),
    ('type', 'Internal collaboration', 'Collaboration', 2),
    ('type', 'External collaboration', 'Collaboration', 3)
) AS bands(band_kind, band_name, band_category, sort_index)
