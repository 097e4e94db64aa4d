WITH person_copy AS (
  SELECT name, max(born) AS born FROM person_nodes WHERE name IS NOT NULL GROUP BY name
), movie_copy AS (
  SELECT title, released, tagline FROM movie_nodes WHERE title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY released DESC NULLS LAST, tagline DESC NULLS LAST) = 1
), compared AS (
  SELECT 'Person' AS label, p.node_id, p.name AS key, 'born' AS property,
         CAST(p.born AS VARCHAR) AS original, CAST(c.born AS VARCHAR) AS copy, c.name IS NOT NULL AS in_copy
  FROM person_nodes p LEFT JOIN person_copy c ON p.name = c.name
  UNION ALL
  SELECT 'Movie', m.node_id, m.title, 'released', CAST(m.released AS VARCHAR), CAST(c.released AS VARCHAR), c.title IS NOT NULL
  FROM movie_nodes m LEFT JOIN movie_copy c ON m.title = c.title
  UNION ALL
  SELECT 'Movie', m.node_id, m.title, 'tagline', m.tagline, c.tagline, c.title IS NOT NULL
  FROM movie_nodes m LEFT JOIN movie_copy c ON m.title = c.title
)
SELECT * FROM compared WHERE NOT in_copy OR original IS DISTINCT FROM copy
