SELECT 'Person' AS label, node_id, name, born, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS BIGINT) AS released, CAST(NULL AS VARCHAR) AS tagline FROM person_nodes
UNION ALL SELECT 'Movie', node_id, NULL, NULL, title, released, tagline FROM movie_nodes
