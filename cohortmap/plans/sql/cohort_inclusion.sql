-- The target entries that meet all three inclusion rules.
-- uses: inclusion_counts
SELECT * EXCLUDE (prior_outcome_count)
FROM inclusion_counts
WHERE visit_count >= 2 AND prior_outcome_count = 0 AND recent_drug_count <= 3
