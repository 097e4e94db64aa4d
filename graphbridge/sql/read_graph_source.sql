SELECT 'person_nodes' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE node_id IS NULL) AS null_ids FROM person_nodes
UNION ALL SELECT 'movie_nodes', count(*), count(*) FILTER (WHERE node_id IS NULL) FROM movie_nodes
UNION ALL SELECT 'acted_in_rels', count(*), count(*) FILTER (WHERE rel_id IS NULL) FROM acted_in_rels
UNION ALL SELECT 'directed_rels', count(*), count(*) FILTER (WHERE rel_id IS NULL) FROM directed_rels
