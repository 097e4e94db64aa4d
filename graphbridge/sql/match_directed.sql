SELECT p.name AS person, m.title AS movie
FROM directed_rels d
JOIN person_nodes p ON d.person_id = p.node_id
JOIN movie_nodes m ON d.movie_id = m.node_id
