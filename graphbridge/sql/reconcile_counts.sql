WITH l AS (
  SELECT 'person' AS name, count(*) AS n FROM person_nodes UNION ALL SELECT 'movie', count(*) FROM movie_nodes
  UNION ALL SELECT 'acted_in', count(*) FROM acted_in_rels UNION ALL SELECT 'directed', count(*) FROM directed_rels),
r AS (
  SELECT 'person' AS name, count(*) AS n FROM person_rows UNION ALL SELECT 'movie', count(*) FROM movie_rows
  UNION ALL SELECT 'acted_in', count(*) FROM acted_in_rows)
SELECT coalesce(l.name, r.name) AS name, l.n AS left_n, r.n AS right_n, coalesce(l.n = r.n, false) AS matches
FROM l FULL OUTER JOIN r ON l.name = r.name
