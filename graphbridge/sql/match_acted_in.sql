SELECT a.rel_id, a.person_id, p.name, p.born, a.movie_id, m.title, m.released, a.roles
FROM acted_in_rels a
JOIN person_nodes p ON a.person_id = p.node_id
JOIN movie_nodes m ON a.movie_id = m.node_id
