SELECT node_id, title, released FROM movie_nodes
WHERE node_id NOT IN (SELECT movie_id FROM directed_rels)
