-- The nine numeric predictors with nulls as 0, one row per subject and predictor.
-- uses: outcome_label
SELECT subject_id, outcome, feature, value
FROM (SELECT subject_id, outcome, coalesce(COLUMNS(* EXCLUDE (subject_id, outcome)), 0)::DOUBLE FROM outcome_label)
UNPIVOT (value FOR feature IN (
    age, condition_count, drug_count, total_days_supply, max_common_route, max_measurement_value,
    max_common_unit, procedure_count, observation_count))
