-- One indicator per person and level of each categorical column.
WITH own_levels AS (
    SELECT person_id, source_column, own_level
    FROM (
        SELECT person_id, coalesce(COLUMNS('^(gender|race|ethnicity)_concept_id$'), 0)::VARCHAR,
               coalesce(gender_source_value, 'unknown') AS gender_source_value
        FROM person
    )
    UNPIVOT (own_level FOR source_column IN (COLUMNS(* EXCLUDE (person_id))))
),
levels AS (
    SELECT source_column, level, row_number() OVER (PARTITION BY source_column ORDER BY level) AS level_no
    FROM (SELECT DISTINCT source_column, own_level AS level FROM own_levels WHERE own_level != 'unknown')
)
SELECT person_id, source_column, level, level_no::INTEGER AS level_no, (own_level = level)::DOUBLE AS value
FROM own_levels
JOIN levels USING (source_column)
