-- The features and the typed gender without nulls.
-- uses: feature_matrix
SELECT filled.*, coalesce(gender_source_value, 'unknown') AS gender_source_value
FROM (SELECT coalesce(COLUMNS(*), 0) FROM feature_matrix) AS filled
LEFT JOIN person ON person_id = subject_id
