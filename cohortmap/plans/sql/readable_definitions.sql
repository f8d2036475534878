-- The definitions whose text is one complete JSON object.
SELECT *
FROM (SELECT cohort_definition_id, try_cast(cohort_definition_syntax AS JSON) AS document FROM cohort_definition)
WHERE json_type(document) = 'OBJECT'
