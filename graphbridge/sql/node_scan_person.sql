SELECT node_id, name, born FROM person_nodes
