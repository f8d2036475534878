-- Drug counts and totals in the lookback year, per hierarchy row and per exposure.
-- uses: target_cohort
WITH ancestry AS (
    SELECT descendant_concept_id AS drug_concept_id, list(ancestor_concept_id) AS ancestors
    FROM concept_ancestor
    GROUP BY ALL
)
SELECT subject_id,
       len(list_distinct(flatten(list(DISTINCT ancestors)))) AS drug_count,
       sum(days_supply * len(ancestors))::BIGINT AS total_days_supply,
       sum(quantity * len(ancestors)) AS total_quantity,
       max(route_concept_id) AS max_common_route,
       sum(days_supply)::BIGINT AS exposure_days_supply,
       sum(quantity) AS exposure_quantity
FROM target_cohort
JOIN drug_exposure ON person_id = subject_id AND cohort_start_date - drug_exposure_start_date BETWEEN 0 AND 365
JOIN ancestry USING (drug_concept_id)
GROUP BY subject_id
