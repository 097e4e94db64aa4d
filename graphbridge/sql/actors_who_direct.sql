WITH b AS (SELECT DISTINCT a.person_id, a.movie_id FROM acted_in_rels a
  JOIN directed_rels d ON a.person_id = d.person_id AND a.movie_id = d.movie_id)
SELECT p.node_id AS person_id, p.name, count(*) AS movies FROM b JOIN person_nodes p ON p.node_id = b.person_id
GROUP BY p.node_id, p.name
