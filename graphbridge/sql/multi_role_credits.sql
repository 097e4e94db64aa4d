SELECT a.rel_id, p.name AS person, m.title AS movie, CAST(len(a.roles) AS INTEGER) AS n_roles, a.roles
FROM acted_in_rels a LEFT JOIN person_nodes p ON a.person_id = p.node_id LEFT JOIN movie_nodes m ON a.movie_id = m.node_id
WHERE len(a.roles) >= 2
