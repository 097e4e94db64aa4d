WITH b AS (SELECT name AS batch_name, count(*) AS rows FROM person_rows WHERE name IS NOT NULL GROUP BY name),
g AS (SELECT DISTINCT name AS graph_name FROM person_nodes WHERE name IS NOT NULL),
u AS (SELECT * FROM b WHERE batch_name NOT IN (SELECT graph_name FROM g))
SELECT u.batch_name, g.graph_name, u.rows FROM u JOIN g ON lower(regexp_replace(u.batch_name, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g')) = lower(regexp_replace(g.graph_name, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'))
