WITH f AS (
  SELECT r.*,
         r.person IS NULL OR r.person NOT IN (SELECT name FROM person_nodes WHERE name IS NOT NULL) AS p_bad,
         r.movie IS NULL OR r.movie NOT IN (SELECT title FROM movie_nodes WHERE title IS NOT NULL) AS m_bad
  FROM acted_in_rows r)
SELECT person, movie, roles, loaded_at,
       CASE WHEN p_bad AND m_bad THEN 'both' WHEN p_bad THEN 'person' ELSE 'movie' END AS reason
FROM f WHERE p_bad OR m_bad
