-- The feature matrix with one row per cell, nulls included.
-- uses: feature_matrix
SELECT variable, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM feature_matrix)
UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(*)))
