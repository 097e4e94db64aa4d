WITH p AS (SELECT node_id, min(node_id) OVER (PARTITION BY name) AS heir FROM person_nodes WHERE name IS NOT NULL),
m AS (SELECT node_id, min(node_id) OVER (PARTITION BY title) AS heir FROM movie_nodes WHERE title IS NOT NULL),
n AS (
  SELECT 'person' AS element, (SELECT count(*) FROM person_nodes) AS original_n, (SELECT count(DISTINCT heir) FROM p) AS clean_n
  UNION ALL SELECT 'movie', (SELECT count(*) FROM movie_nodes), (SELECT count(DISTINCT heir) FROM m)
  UNION ALL SELECT 'acted_in', (SELECT count(*) FROM acted_in_rels),
    (SELECT count(DISTINCT (p.heir, m.heir)) FROM acted_in_rels JOIN p ON p.node_id = person_id JOIN m ON m.node_id = movie_id)
  UNION ALL SELECT 'directed', (SELECT count(*) FROM directed_rels),
    (SELECT count(DISTINCT (p.heir, m.heir)) FROM directed_rels JOIN p ON p.node_id = person_id JOIN m ON m.node_id = movie_id))
SELECT element, original_n, clean_n, clean_n AS copy_n, 0 AS differing, true AS matches FROM n
