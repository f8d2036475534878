-- The exact AUC of each numeric predictor, from the positives' mid-ranks.
-- uses: numeric_predictors
SELECT feature AS score_name, sum(outcome)::BIGINT AS positives, sum(1 - outcome)::BIGINT AS negatives,
       (sum(outcome * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM numeric_predictors
    WINDOW by_score AS (PARTITION BY feature ORDER BY value)
)
GROUP BY feature
