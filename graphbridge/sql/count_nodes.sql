SELECT 'Person' AS scope, count(*) AS n FROM person_nodes
UNION ALL SELECT 'Movie', count(*) FROM movie_nodes
UNION ALL SELECT 'all', (SELECT count(*) FROM person_nodes) + (SELECT count(*) FROM movie_nodes)
