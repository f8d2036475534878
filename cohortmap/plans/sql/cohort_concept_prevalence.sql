-- Target patients with an event below each concept in their lookback year.
-- uses: lookback_events, target_cohort
SELECT event_table, ancestor_concept_id,
       count(DISTINCT subject_id) AS subject_count,
       count(DISTINCT subject_id) FILTER (outcome = 1) AS outcome_subjects,
       count(DISTINCT subject_id) / (SELECT count(*) FROM target_cohort) AS prevalence
FROM lookback_events
JOIN target_cohort USING (subject_id)
JOIN concept_ancestor ON descendant_concept_id = concept_id
WHERE event_table IN ('condition_occurrence', 'drug_exposure', 'measurement', 'procedure_occurrence')
GROUP BY event_table, ancestor_concept_id
