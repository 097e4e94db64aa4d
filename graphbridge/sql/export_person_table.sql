SELECT name, born FROM person_nodes
