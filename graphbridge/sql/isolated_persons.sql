SELECT node_id, name, born FROM person_nodes
WHERE node_id NOT IN (SELECT person_id FROM acted_in_rels)
  AND node_id NOT IN (SELECT person_id FROM directed_rels)
