-- Every pair of concepts joined by a chain of links, with the length of its shortest chain.
WITH RECURSIVE links AS (
    SELECT DISTINCT ancestor_concept_id, descendant_concept_id FROM concept_ancestor
),
reached(ancestor_concept_id, descendant_concept_id, hops)
USING KEY (ancestor_concept_id, descendant_concept_id) AS (
    SELECT DISTINCT concept_id, concept_id, 0
    FROM (SELECT unnest([ancestor_concept_id, descendant_concept_id]) AS concept_id FROM links)
    UNION ALL
    SELECT DISTINCT r.ancestor_concept_id, l.descendant_concept_id, r.hops + 1
    FROM reached r
    JOIN links l ON l.ancestor_concept_id = r.descendant_concept_id
    ANTI JOIN recurring.reached known
        ON known.ancestor_concept_id = r.ancestor_concept_id
       AND known.descendant_concept_id = l.descendant_concept_id
)
SELECT r.*, l.ancestor_concept_id IS NOT NULL AS was_listed
FROM reached r
LEFT JOIN links l
    ON l.ancestor_concept_id = r.ancestor_concept_id AND l.descendant_concept_id = r.descendant_concept_id
