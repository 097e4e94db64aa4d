WITH batch AS (
  SELECT name, born, country FROM (
    SELECT *, row_number() OVER (PARTITION BY name
      ORDER BY loaded_at DESC, born DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM person_rows WHERE name IS NOT NULL) WHERE rn = 1)
SELECT n.name,
       CASE WHEN b.name IS NOT NULL THEN b.born ELSE n.born END AS born,
       CASE WHEN b.name IS NOT NULL THEN b.country ELSE NULL END AS country,
       true AS existed
FROM person_nodes n LEFT JOIN batch b ON n.name = b.name
UNION ALL
SELECT name, born, country, false FROM batch WHERE name NOT IN (SELECT name FROM person_nodes WHERE name IS NOT NULL)
