SELECT name AS type, n FROM (SELECT 'Person' AS name, count(*) AS n FROM person_nodes
UNION ALL SELECT 'Movie', count(*) FROM movie_nodes
UNION ALL SELECT 'ACTED_IN', count(*) FROM acted_in_rels a
  WHERE a.person_id IN (SELECT node_id FROM person_nodes) AND a.movie_id IN (SELECT node_id FROM movie_nodes)
UNION ALL SELECT 'DIRECTED', count(*) FROM directed_rels d
  WHERE d.person_id IN (SELECT node_id FROM person_nodes) AND d.movie_id IN (SELECT node_id FROM movie_nodes)) WHERE name IN ('ACTED_IN', 'DIRECTED')
