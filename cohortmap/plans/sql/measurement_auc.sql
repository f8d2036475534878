-- The exact AUC of each kind of measurement, from the positives' mid-ranks.
-- uses: target_cohort
WITH scores AS (
    SELECT measurement_concept_id, subject_id, outcome, max(value_as_number) AS score
    FROM target_cohort
    JOIN measurement ON person_id = subject_id AND cohort_start_date - measurement_date BETWEEN 0 AND 365
    WHERE value_as_number IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scores
    WINDOW by_score AS (PARTITION BY measurement_concept_id ORDER BY score)
)
SELECT measurement_concept_id, sum(outcome)::BIGINT AS positives, sum(1 - outcome)::BIGINT AS negatives,
       (sum(outcome * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY measurement_concept_id
