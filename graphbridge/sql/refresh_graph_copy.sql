WITH ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at, tx_id DESC NULLS LAST, committed_at DESC NULLS LAST, op DESC NULLS LAST, kind DESC NULLS LAST, label DESC NULLS LAST, node_id DESC NULLS LAST, rel_id DESC NULLS LAST, start_id DESC NULLS LAST, end_id DESC NULLS LAST, props DESC NULLS LAST) AS k FROM graph_changes) WHERE k = 1),
nw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY committed_at DESC, change_id DESC) AS r
       FROM ch WHERE kind = 'node' AND node_id IS NOT NULL) WHERE r = 1),
base AS (SELECT node_id, 'Person' AS label, name, born, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS BIGINT) AS released, CAST(NULL AS VARCHAR) AS tagline FROM person_nodes
  UNION ALL SELECT node_id, 'Movie', NULL, NULL, title, released, tagline FROM movie_nodes),
nodes AS (
  SELECT * FROM base WHERE node_id NOT IN (SELECT node_id FROM nw)
  UNION ALL
  SELECT node_id, label,
    CASE WHEN label = 'Person' THEN props.name END, CASE WHEN label = 'Person' THEN props.born END,
    CASE WHEN label = 'Movie' THEN props.title END, CASE WHEN label = 'Movie' THEN props.released END,
    CASE WHEN label = 'Movie' THEN props.tagline END
  FROM nw WHERE op <> 'delete'),
rw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rel_id ORDER BY committed_at DESC, change_id DESC) AS r
       FROM ch WHERE kind = 'relationship' AND label = 'ACTED_IN' AND rel_id IS NOT NULL) WHERE r = 1),
rels AS (
  SELECT rel_id, person_id, movie_id, roles FROM acted_in_rels WHERE rel_id NOT IN (SELECT rel_id FROM rw)
  UNION ALL SELECT rel_id, start_id, end_id, props.roles FROM rw WHERE op <> 'delete'),
live AS (SELECT * FROM rels
  WHERE person_id IN (SELECT node_id FROM nodes WHERE label = 'Person') AND movie_id IN (SELECT node_id FROM nodes WHERE label = 'Movie')),
persons AS (SELECT node_id, name, born FROM nodes WHERE label = 'Person'),
movies AS (SELECT node_id, title, released, tagline FROM nodes WHERE label = 'Movie'),
led AS (SELECT * FROM directed_rels WHERE person_id IN (SELECT node_id FROM persons) AND movie_id IN (SELECT node_id FROM movies)),
b_person AS (SELECT name, born FROM persons),
b_movie AS (SELECT title, released, tagline FROM movies),
b_acted AS (SELECT p.name AS person, m.title AS movie, roles FROM live r LEFT JOIN persons p ON p.node_id = r.person_id LEFT JOIN movies m ON m.node_id = r.movie_id),
b_directed AS (SELECT p.name AS person, m.title AS movie FROM led r LEFT JOIN persons p ON p.node_id = r.person_id LEFT JOIN movies m ON m.node_id = r.movie_id),
a_person AS (SELECT name, born FROM person_nodes),
a_movie AS (SELECT title, released, tagline FROM movie_nodes),
a_acted AS (SELECT p.name AS person, m.title AS movie, roles FROM acted_in_rels r LEFT JOIN person_nodes p ON p.node_id = r.person_id LEFT JOIN movie_nodes m ON m.node_id = r.movie_id),
a_directed AS (SELECT p.name AS person, m.title AS movie FROM directed_rels r LEFT JOIN person_nodes p ON p.node_id = r.person_id LEFT JOIN movie_nodes m ON m.node_id = r.movie_id),
a_p AS (SELECT name, max(born) AS born FROM a_person WHERE name IS NOT NULL GROUP BY name),
a_m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY released DESC NULLS LAST, tagline DESC NULLS LAST) AS r FROM a_movie WHERE title IS NOT NULL) WHERE r = 1),
a_a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person, movie ORDER BY list_transform(roles, lambda x: CASE WHEN x IS NULL THEN '0' ELSE '1' || x END) DESC NULLS LAST) AS r
  FROM a_acted WHERE person IS NOT NULL AND movie IS NOT NULL) WHERE r = 1),
a_d AS (SELECT DISTINCT person, movie FROM a_directed WHERE person IS NOT NULL AND movie IS NOT NULL),
b_p AS (SELECT name, max(born) AS born FROM b_person WHERE name IS NOT NULL GROUP BY name),
b_m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY released DESC NULLS LAST, tagline DESC NULLS LAST) AS r FROM b_movie WHERE title IS NOT NULL) WHERE r = 1),
b_a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person, movie ORDER BY list_transform(roles, lambda x: CASE WHEN x IS NULL THEN '0' ELSE '1' || x END) DESC NULLS LAST) AS r
  FROM b_acted WHERE person IS NOT NULL AND movie IS NOT NULL) WHERE r = 1),
b_d AS (SELECT DISTINCT person, movie FROM b_directed WHERE person IS NOT NULL AND movie IS NOT NULL)
SELECT 'PersonRT' AS element, count(*) FILTER (o.name IS NULL) AS added, count(*) FILTER (n.name IS NULL) AS removed,
  count(*) FILTER (o.name IS NOT NULL AND n.name IS NOT NULL AND NOT (o.born IS NOT DISTINCT FROM n.born)) AS updated,
  count(*) FILTER (o.name IS NOT NULL AND n.name IS NOT NULL AND o.born IS NOT DISTINCT FROM n.born) AS unchanged FROM a_p o FULL JOIN b_p n ON o.name = n.name
UNION ALL SELECT 'MovieRT' AS element, count(*) FILTER (o.title IS NULL) AS added, count(*) FILTER (n.title IS NULL) AS removed,
  count(*) FILTER (o.title IS NOT NULL AND n.title IS NOT NULL AND NOT (o.released IS NOT DISTINCT FROM n.released AND o.tagline IS NOT DISTINCT FROM n.tagline)) AS updated,
  count(*) FILTER (o.title IS NOT NULL AND n.title IS NOT NULL AND o.released IS NOT DISTINCT FROM n.released AND o.tagline IS NOT DISTINCT FROM n.tagline) AS unchanged FROM a_m o FULL JOIN b_m n ON o.title = n.title
UNION ALL SELECT 'ACTED_IN_RT' AS element, count(*) FILTER (o.person IS NULL) AS added, count(*) FILTER (n.person IS NULL) AS removed,
  count(*) FILTER (o.person IS NOT NULL AND n.person IS NOT NULL AND NOT (o.roles IS NOT DISTINCT FROM n.roles)) AS updated,
  count(*) FILTER (o.person IS NOT NULL AND n.person IS NOT NULL AND o.roles IS NOT DISTINCT FROM n.roles) AS unchanged FROM a_a o FULL JOIN b_a n ON o.person = n.person AND o.movie = n.movie
UNION ALL SELECT 'DIRECTED_RT' AS element, count(*) FILTER (o.person IS NULL) AS added, count(*) FILTER (n.person IS NULL) AS removed,
  count(*) FILTER (o.person IS NOT NULL AND n.person IS NOT NULL AND NOT (true)) AS updated,
  count(*) FILTER (o.person IS NOT NULL AND n.person IS NOT NULL AND true) AS unchanged FROM a_d o FULL JOIN b_d n ON o.person = n.person AND o.movie = n.movie
