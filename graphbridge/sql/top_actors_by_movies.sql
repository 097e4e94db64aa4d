WITH m AS (SELECT person_id, count(DISTINCT movie_id) AS movies FROM acted_in_rels GROUP BY person_id)
SELECT row_number() OVER (ORDER BY m.movies DESC, p.node_id) AS rank, p.node_id AS person_id, p.name, m.movies
FROM m JOIN person_nodes p ON p.node_id = m.person_id
ORDER BY m.movies DESC, p.node_id LIMIT 20
