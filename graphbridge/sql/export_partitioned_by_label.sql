WITH years AS (
  SELECT 'person' AS table_name, born AS y FROM person_nodes UNION ALL SELECT 'movie', released FROM movie_nodes
  UNION ALL SELECT 'acted_in', released FROM acted_in_rels LEFT JOIN movie_nodes ON node_id = movie_id
  UNION ALL SELECT 'directed', released FROM directed_rels LEFT JOIN movie_nodes ON node_id = movie_id)
SELECT table_name, CAST(floor(y / 10.0) * 10 AS BIGINT) AS decade, count(*) AS row_count FROM years GROUP BY ALL
