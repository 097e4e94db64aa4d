SELECT p.node_id AS person_id, p.name, min(m.released) AS first_year, max(m.released) AS last_year,
       max(m.released) - min(m.released) AS span
FROM acted_in_rels a JOIN movie_nodes m ON a.movie_id = m.node_id JOIN person_nodes p ON a.person_id = p.node_id
WHERE m.released IS NOT NULL
GROUP BY p.node_id, p.name
