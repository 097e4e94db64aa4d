WITH bad AS (SELECT row_number() OVER () AS id, * FROM acted_in_rows
  WHERE person IS NULL OR movie IS NULL OR person NOT IN (SELECT name FROM person_nodes WHERE name IS NOT NULL) OR movie NOT IN (SELECT title FROM movie_nodes WHERE title IS NOT NULL)),
pe AS (SELECT name AS k, count(*) AS n, min(node_id) AS i FROM person_nodes WHERE name IS NOT NULL GROUP BY ALL),
pa AS (SELECT lower(regexp_replace(name, '^[\s\x{85}\x{A0}\p{Z}]+|[\s\x{85}\x{A0}\p{Z}]+$', '', 'g')) AS k, count(*) AS n, min(node_id) AS i FROM person_nodes WHERE name IS NOT NULL GROUP BY ALL),
me AS (SELECT title AS k, count(*) AS n, min(node_id) AS i FROM movie_nodes WHERE title IS NOT NULL GROUP BY ALL),
ma AS (SELECT lower(regexp_replace(title, '^[\s\x{85}\x{A0}\p{Z}]+|[\s\x{85}\x{A0}\p{Z}]+$', '', 'g')) AS k, count(*) AS n, min(node_id) AS i FROM movie_nodes WHERE title IS NOT NULL GROUP BY ALL),
met AS (SELECT bad.*, coalesce(pe.n, pa.n, 0) AS pn, coalesce(pe.i, pa.i) AS pi, coalesce(me.n, ma.n, 0) AS mn, coalesce(me.i, ma.i) AS mi FROM bad
  LEFT JOIN pe ON pe.k = person LEFT JOIN pa ON pa.k = lower(regexp_replace(person, '^[\s\x{85}\x{A0}\p{Z}]+|[\s\x{85}\x{A0}\p{Z}]+$', '', 'g')) LEFT JOIN me ON me.k = movie LEFT JOIN ma ON ma.k = lower(regexp_replace(movie, '^[\s\x{85}\x{A0}\p{Z}]+|[\s\x{85}\x{A0}\p{Z}]+$', '', 'g')))
SELECT person, movie, roles, loaded_at, CASE WHEN pn = 1 THEN pi END AS person_id, CASE WHEN mn = 1 THEN mi END AS movie_id,
  CASE WHEN pn = 0 OR mn = 0 THEN 'unmatched' WHEN pn > 1 OR mn > 1 THEN 'ambiguous' ELSE 'repaired' END AS outcome FROM met
