WITH x AS (SELECT DISTINCT person_id, movie_id FROM acted_in_rels),
own AS (SELECT movie_id FROM x WHERE person_id = 2),
peers AS (SELECT DISTINCT person_id FROM x WHERE movie_id IN (SELECT movie_id FROM own) AND person_id <> 2)
SELECT m.node_id AS movie_id, m.title, count(DISTINCT x.person_id) AS via
FROM x JOIN movie_nodes m ON m.node_id = x.movie_id
WHERE x.person_id IN (SELECT person_id FROM peers) AND x.movie_id NOT IN (SELECT movie_id FROM own)
GROUP BY m.node_id, m.title
