WITH e AS (SELECT p.name AS person, m.title AS movie, a.roles
FROM acted_in_rels a
LEFT JOIN person_nodes p ON a.person_id = p.node_id
LEFT JOIN movie_nodes m ON a.movie_id = m.node_id),
d AS (SELECT p.name AS person, m.title AS movie FROM directed_rels x
      LEFT JOIN person_nodes p ON x.person_id = p.node_id LEFT JOIN movie_nodes m ON x.movie_id = m.node_id),
c AS (
  SELECT 'person' AS element, (SELECT count(*) FROM person_nodes) AS left_n, (SELECT count(DISTINCT name) FROM person_nodes) AS right_n
  UNION ALL SELECT 'movie', (SELECT count(*) FROM movie_nodes), (SELECT count(DISTINCT title) FROM movie_nodes)
  UNION ALL SELECT 'acted_in', (SELECT count(*) FROM acted_in_rels),
    (SELECT count(*) FROM (SELECT DISTINCT person, movie FROM e WHERE person IS NOT NULL AND movie IS NOT NULL))
  UNION ALL SELECT 'directed', (SELECT count(*) FROM directed_rels),
    (SELECT count(*) FROM (SELECT DISTINCT person, movie FROM d WHERE person IS NOT NULL AND movie IS NOT NULL)))
SELECT element, left_n, right_n, left_n = right_n AS matches FROM c
