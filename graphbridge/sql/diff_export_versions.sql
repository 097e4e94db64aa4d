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
a_directed AS (SELECT p.name AS person, m.title AS movie FROM directed_rels r LEFT JOIN person_nodes p ON p.node_id = r.person_id LEFT JOIN movie_nodes m ON m.node_id = r.movie_id)
SELECT 'person' AS table_name, name AS person, CAST(NULL AS VARCHAR) AS movie,
  CASE WHEN sum(o) = 0 THEN 'added' WHEN sum(n) = 0 THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT name, born, sum(o) AS o, sum(n) AS n FROM (SELECT name, born, 1 AS o, 0 AS n FROM a_person UNION ALL SELECT name, born, 0, 1 FROM b_person) GROUP BY ALL)
GROUP BY name HAVING bool_or(o <> n)
UNION ALL
SELECT 'movie' AS table_name, CAST(NULL AS VARCHAR) AS person, title AS movie,
  CASE WHEN sum(o) = 0 THEN 'added' WHEN sum(n) = 0 THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT title, released, tagline, sum(o) AS o, sum(n) AS n FROM (SELECT title, released, tagline, 1 AS o, 0 AS n FROM a_movie UNION ALL SELECT title, released, tagline, 0, 1 FROM b_movie) GROUP BY ALL)
GROUP BY title HAVING bool_or(o <> n)
UNION ALL
SELECT 'acted_in' AS table_name, person AS person, movie AS movie,
  CASE WHEN sum(o) = 0 THEN 'added' WHEN sum(n) = 0 THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT person, movie, roles, sum(o) AS o, sum(n) AS n FROM (SELECT person, movie, roles, 1 AS o, 0 AS n FROM a_acted UNION ALL SELECT person, movie, roles, 0, 1 FROM b_acted) GROUP BY ALL)
GROUP BY person, movie HAVING bool_or(o <> n)
UNION ALL
SELECT 'directed' AS table_name, person AS person, movie AS movie,
  CASE WHEN sum(o) = 0 THEN 'added' WHEN sum(n) = 0 THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT person, movie, sum(o) AS o, sum(n) AS n FROM (SELECT person, movie, 1 AS o, 0 AS n FROM a_directed UNION ALL SELECT person, movie, 0, 1 FROM b_directed) GROUP BY ALL)
GROUP BY person, movie HAVING bool_or(o <> n)
