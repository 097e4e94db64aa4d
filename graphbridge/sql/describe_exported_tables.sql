WITH acted AS (SELECT name, title, roles FROM acted_in_rels LEFT JOIN person_nodes p ON p.node_id = person_id LEFT JOIN movie_nodes m ON m.node_id = movie_id),
led AS (SELECT name, title FROM directed_rels LEFT JOIN person_nodes p ON p.node_id = person_id LEFT JOIN movie_nodes m ON m.node_id = movie_id),
c AS (
  SELECT 'person' AS table_name, 1 AS position, 'name' AS column_name, 'string' AS type, count(*) AS row_count, count(*) - count(name) AS null_count FROM person_nodes
  UNION ALL SELECT 'person', 2, 'born', 'bigint', count(*), count(*) - count(born) FROM person_nodes
  UNION ALL SELECT 'movie', 1, 'title', 'string', count(*), count(*) - count(title) FROM movie_nodes
  UNION ALL SELECT 'movie', 2, 'released', 'bigint', count(*), count(*) - count(released) FROM movie_nodes
  UNION ALL SELECT 'movie', 3, 'tagline', 'string', count(*), count(*) - count(tagline) FROM movie_nodes
  UNION ALL SELECT 'acted_in', 1, 'person', 'string', count(*), count(*) - count(name) FROM acted
  UNION ALL SELECT 'acted_in', 2, 'movie', 'string', count(*), count(*) - count(title) FROM acted
  UNION ALL SELECT 'acted_in', 3, 'roles', 'array<string>', count(*), count(*) - count(roles) FROM acted
  UNION ALL SELECT 'directed', 1, 'person', 'string', count(*), count(*) - count(name) FROM led
  UNION ALL SELECT 'directed', 2, 'movie', 'string', count(*), count(*) - count(title) FROM led)
SELECT 'graph_export' AS namespace, * FROM c
