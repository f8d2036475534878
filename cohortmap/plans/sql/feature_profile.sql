-- Exact statistics of every column of the feature matrix.
-- uses: feature_values
SELECT variable, avg(value) AS mean, min(value) AS min, median(value) AS median, max(value) AS max,
       count(*) - count(value) AS nmissing,
       if(variable IN ('total_quantity', 'max_measurement_value', 'max_observation_value'), 'double', 'bigint')
           AS eltype
FROM feature_values
GROUP BY variable
