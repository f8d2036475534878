-- What the three inclusion rules count for each target entry.
-- uses: target_cohort, definition_diagnoses
SELECT subject_id, cohort_start_date, cohort_end_date,
       (SELECT count(DISTINCT visit_occurrence_id) FROM visit_occurrence
        WHERE person_id = t.subject_id AND visit_start_date - cohort_start_date BETWEEN -365 AND 0) AS visit_count,
       (SELECT count(*) FROM definition_diagnoses d
        WHERE d.subject_id = t.subject_id AND cohort_definition_id = 2
          AND event_date - cohort_start_date BETWEEN -365 AND -1) AS prior_outcome_count,
       (SELECT count(DISTINCT drug_exposure_id) FROM drug_exposure
        WHERE person_id = t.subject_id
          AND drug_exposure_start_date - cohort_start_date BETWEEN -180 AND -1) AS recent_drug_count
FROM target_cohort t
