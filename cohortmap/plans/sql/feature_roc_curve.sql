-- Every point of each numeric predictor's ROC curve.
-- uses: numeric_predictors
SELECT DISTINCT feature AS score_name, value AS threshold,
       (sum(outcome) OVER from_top)::BIGINT AS true_positives,
       (sum(1 - outcome) OVER from_top)::BIGINT AS false_positives,
       sum(outcome) OVER from_top / nullif(sum(outcome) OVER own, 0) AS tpr,
       sum(1 - outcome) OVER from_top / nullif(sum(1 - outcome) OVER own, 0) AS fpr
FROM numeric_predictors
WINDOW own AS (PARTITION BY feature), from_top AS (PARTITION BY feature ORDER BY value DESC)
