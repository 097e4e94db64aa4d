SELECT m.node_id AS movie_id, m.title,
       count(DISTINCT a.person_id) AS actors, count(a.rel_id) AS credits
FROM movie_nodes m LEFT JOIN acted_in_rels a ON a.movie_id = m.node_id
GROUP BY m.node_id, m.title
