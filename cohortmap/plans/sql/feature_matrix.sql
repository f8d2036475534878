-- One row of features per target patient with a person row or a counted event.
-- uses: demographic_features, condition_features, drug_features
-- uses: measurement_features, procedure_features, observation_features
SELECT * EXCLUDE (age_at_index, exposure_days_supply, exposure_quantity)
FROM demographic_features
FULL JOIN condition_features USING (subject_id)
FULL JOIN drug_features USING (subject_id)
FULL JOIN measurement_features USING (subject_id)
FULL JOIN procedure_features USING (subject_id)
FULL JOIN observation_features USING (subject_id)
