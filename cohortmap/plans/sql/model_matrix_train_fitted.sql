-- Model inputs, with levels and scales fitted on the patients who entered before 2024.
-- uses: numeric_predictors, feature_matrix, target_cohort
WITH subjects AS (
    SELECT subject_id, outcome, if(cohort_start_date < DATE '2024-01-01', 'train', 'test') AS split
    FROM target_cohort
),
train AS (SELECT subject_id FROM subjects WHERE split = 'train'),
scales AS (
    SELECT feature, mean, stddev_samp(value - mean) AS deviation
    FROM (
        SELECT *, avg(value) OVER (PARTITION BY feature) AS mean
        FROM numeric_predictors
        SEMI JOIN train USING (subject_id)
    )
    GROUP BY feature, mean
    HAVING count(DISTINCT value) > 1
),
codes AS (
    SELECT subject_id, source_column, code
    FROM (SELECT subject_id, coalesce(COLUMNS('_concept_id$'), 0) FROM feature_matrix)
    UNPIVOT (code FOR source_column IN (gender_concept_id, race_concept_id, ethnicity_concept_id))
),
cells AS (
    SELECT subject_id, feature, coalesce((value - mean) / deviation, value) AS value
    FROM numeric_predictors
    LEFT JOIN scales USING (feature)
    UNION ALL
    SELECT subject_id, source_column || '_' || level, (code = level)::DOUBLE
    FROM codes
    JOIN (SELECT DISTINCT source_column, code AS level FROM codes SEMI JOIN train USING (subject_id))
        USING (source_column)
)
SELECT * FROM cells JOIN subjects USING (subject_id)
