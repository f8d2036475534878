-- The numeric predictors as z-scores over all subjects.
-- uses: numeric_predictors
SELECT *
FROM (
    SELECT subject_id, feature,
           if(min(value) OVER own < max(value) OVER own,
              (value - avg(value) OVER own) / stddev_samp(value) OVER own, value) AS z_score
    FROM numeric_predictors
    WINDOW own AS (PARTITION BY feature)
)
PIVOT (first(z_score) FOR feature IN (
    'age', 'condition_count', 'drug_count', 'total_days_supply', 'max_common_route', 'max_measurement_value',
    'max_common_unit', 'procedure_count', 'observation_count'))
