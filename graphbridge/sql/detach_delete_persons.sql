SELECT 'ACTED_IN' AS type, rel_id, person_id, movie_id FROM acted_in_rels
WHERE person_id NOT IN (SELECT node_id FROM person_nodes WHERE born < 1950)
UNION ALL
SELECT 'DIRECTED', rel_id, person_id, movie_id FROM directed_rels
WHERE person_id NOT IN (SELECT node_id FROM person_nodes WHERE born < 1950)
