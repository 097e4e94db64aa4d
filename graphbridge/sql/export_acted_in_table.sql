SELECT p.name AS person, m.title AS movie, a.roles
FROM acted_in_rels a
LEFT JOIN person_nodes p ON a.person_id = p.node_id
LEFT JOIN movie_nodes m ON a.movie_id = m.node_id
