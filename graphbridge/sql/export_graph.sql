SELECT 'person' AS table_name, count(*) AS row_count FROM person_nodes
UNION ALL SELECT 'movie', count(*) FROM movie_nodes
UNION ALL SELECT 'acted_in', count(*) FROM acted_in_rels
UNION ALL SELECT 'directed', count(*) FROM directed_rels
