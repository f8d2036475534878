-- The concepts of every concept set.
-- uses: concept_set_items
WITH reached AS (
    SELECT cohort_definition_id, concept_set_id, concept_id, is_excluded, true AS is_listed
    FROM concept_set_items
    UNION ALL
    SELECT cohort_definition_id, concept_set_id, descendant_concept_id, is_excluded, false
    FROM concept_set_items
    JOIN concept_ancestor ON ancestor_concept_id = concept_id AND include_descendants
)
SELECT cohort_definition_id, concept_set_id, concept_id, bool_or(is_listed) AS is_listed
FROM reached
ANTI JOIN (FROM reached WHERE is_excluded) USING (cohort_definition_id, concept_set_id, concept_id)
WHERE concept_id IS NOT NULL
GROUP BY ALL
