-- Whether each definition can be built as a plain one, and its settings.
-- uses: readable_definitions, entry_criteria, concept_set_items
WITH settings AS (
    SELECT *,
           try_cast(document ->> '$.PrimaryCriteria.ObservationWindow.PriorDays' AS INTEGER) AS prior_days,
           try_cast(document ->> '$.PrimaryCriteria.ObservationWindow.PostDays' AS INTEGER) AS post_days,
           try_cast(document ->> '$.CollapseSettings.EraPad' AS INTEGER) AS era_pad,
           document ->> '$.PrimaryCriteria.PrimaryCriteriaLimit.Type' AS primary_limit,
           document ->> '$.QualifiedLimit.Type' AS qualified_limit,
           document ->> '$.ExpressionLimit.Type' AS expression_limit,
           (SELECT list(concept_set_id) FROM concept_set_items items
            WHERE items.cohort_definition_id = cohort_definition.cohort_definition_id) AS set_ids
    FROM cohort_definition
    LEFT JOIN readable_definitions USING (cohort_definition_id)
),
criteria AS (
    SELECT cohort_definition_id,
           bool_and(concept_set_id IS NULL OR coalesce(list_contains(set_ids, concept_set_id), false)) AS name_known_sets,
           bool_and(event_table IS NOT NULL AND concept_set_id IS NOT NULL AND is_plain) AS are_plain
    FROM entry_criteria
    JOIN settings USING (cohort_definition_id)
    GROUP BY ALL
),
flags AS (
    SELECT cohort_definition_id, flag, json_extract(item, flag)::VARCHAR AS content
    FROM (SELECT *, unnest(json_extract(document, '$.ConceptSets[*].expression.items[*]')) AS item
          FROM readable_definitions),
         (VALUES ('includeDescendants'), ('isExcluded'), ('includeMapped')) AS names(flag)
),
further_fields AS (
    SELECT cohort_definition_id
    FROM (SELECT *, unnest(json_keys(document)) AS field FROM readable_definitions)
    WHERE field NOT IN ('ConceptSets', 'PrimaryCriteria', 'QualifiedLimit', 'ExpressionLimit',
                        'CollapseSettings', 'cdmVersionRange')
      AND json_extract(document, field)::VARCHAR NOT IN ('null', '[]', '{}')
)
SELECT cohort_definition_id,
       CASE
           WHEN document IS NULL THEN 'unreadable'
           WHEN (name_known_sets
                 AND prior_days + post_days + era_pad IS NOT NULL
                 AND primary_limit IN ('First', 'Last', 'All')
                 AND qualified_limit IN ('First', 'Last', 'All')
                 AND expression_limit IN ('First', 'Last', 'All')) IS NOT TRUE
             OR cohort_definition_id IN (SELECT cohort_definition_id FROM concept_set_items WHERE concept_id IS NULL)
             OR cohort_definition_id IN (
                 SELECT cohort_definition_id FROM flags WHERE content NOT IN ('true', 'false', 'null'))
               THEN 'invalid'
           WHEN NOT are_plain
             OR cohort_definition_id IN (FROM further_fields)
             OR cohort_definition_id IN (
                 SELECT cohort_definition_id FROM flags WHERE flag = 'includeMapped' AND content = 'true')
             OR (document ->> '$.CollapseSettings.CollapseType') != 'ERA'
               THEN 'unsupported'
           ELSE 'ok'
       END AS status,
       prior_days, post_days, era_pad, primary_limit, qualified_limit, expression_limit
FROM settings
LEFT JOIN criteria USING (cohort_definition_id)
