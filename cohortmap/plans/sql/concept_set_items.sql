-- Every item of every concept set of the readable definitions.
-- uses: readable_definitions
WITH concept_sets AS (
    SELECT cohort_definition_id, unnest(json_extract(document, '$.ConceptSets[*]')) AS concept_set
    FROM readable_definitions
),
items AS (
    SELECT cohort_definition_id, concept_set, unnest(listed) AS item, generate_subscripts(listed, 1) AS item_no
    FROM (SELECT *, json_extract(concept_set, '$.expression.items[*]') AS listed FROM concept_sets)
)
SELECT cohort_definition_id,
       (concept_set ->> 'id')::BIGINT AS concept_set_id,
       item_no::INTEGER AS item_no,
       concept_set ->> 'name' AS concept_set_name,
       (item ->> '$.concept.CONCEPT_ID')::BIGINT AS concept_id,
       item ->> '$.concept.CONCEPT_NAME' AS concept_name,
       item ->> '$.concept.DOMAIN_ID' AS domain_id,
       item ->> '$.concept.VOCABULARY_ID' AS vocabulary_id,
       coalesce((item ->> 'includeDescendants')::BOOLEAN, false) AS include_descendants,
       coalesce((item ->> 'isExcluded')::BOOLEAN, false) AS is_excluded
FROM items
