WITH a_person AS (SELECT name, born FROM person_nodes),
a_movie AS (SELECT title, released, tagline FROM movie_nodes),
a_acted AS (SELECT p.name AS person, m.title AS movie, roles FROM acted_in_rels r LEFT JOIN person_nodes p ON p.node_id = r.person_id LEFT JOIN movie_nodes m ON m.node_id = r.movie_id),
a_directed AS (SELECT p.name AS person, m.title AS movie FROM directed_rels r LEFT JOIN person_nodes p ON p.node_id = r.person_id LEFT JOIN movie_nodes m ON m.node_id = r.movie_id),
a_p AS (SELECT name, max(born) AS born FROM a_person WHERE name IS NOT NULL GROUP BY name),
a_m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY released DESC NULLS LAST, tagline DESC NULLS LAST) AS r FROM a_movie WHERE title IS NOT NULL) WHERE r = 1),
a_a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person, movie ORDER BY list_transform(roles, lambda x: CASE WHEN x IS NULL THEN '0' ELSE '1' || x END) DESC NULLS LAST) AS r
  FROM a_acted WHERE person IS NOT NULL AND movie IS NOT NULL) WHERE r = 1),
a_d AS (SELECT DISTINCT person, movie FROM a_directed WHERE person IS NOT NULL AND movie IS NOT NULL)
SELECT 'ACTED_IN_RT' AS type, person, born, movie, released, tagline, roles FROM a_a JOIN a_p ON name = person JOIN a_m ON title = movie
UNION ALL SELECT 'DIRECTED_RT', person, born, movie, released, tagline, NULL FROM a_d JOIN a_p ON name = person JOIN a_m ON title = movie
