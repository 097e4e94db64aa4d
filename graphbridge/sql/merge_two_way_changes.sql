WITH ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at, tx_id DESC NULLS LAST, committed_at DESC NULLS LAST, op DESC NULLS LAST, kind DESC NULLS LAST, label DESC NULLS LAST, node_id DESC NULLS LAST, rel_id DESC NULLS LAST, start_id DESC NULLS LAST, end_id DESC NULLS LAST, props DESC NULLS LAST) AS k FROM graph_changes) WHERE k = 1),
-- of a node's changes committed at once the last one counts
moments AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id, committed_at ORDER BY change_id DESC) AS r
  FROM ch WHERE kind = 'node' AND node_id IS NOT NULL) WHERE r = 1),
versions AS (
  SELECT node_id, 'Person' AS label, name, born, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS BIGINT) AS released, CAST(NULL AS VARCHAR) AS tagline,
    CAST(NULL AS TIMESTAMPTZ) AS valid_from, 'base' AS op FROM person_nodes
  UNION ALL SELECT node_id, 'Movie', NULL, NULL, title, released, tagline, NULL, 'base' FROM movie_nodes
  UNION ALL SELECT node_id, label,
    CASE WHEN label = 'Person' THEN props.name END, CASE WHEN label = 'Person' THEN props.born END,
    CASE WHEN label = 'Movie' THEN props.title END, CASE WHEN label = 'Movie' THEN props.released END,
    CASE WHEN label = 'Movie' THEN props.tagline END, committed_at, op FROM moments),
spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY node_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions),
history AS (SELECT * FROM spans WHERE op <> 'delete'),
nodes AS (SELECT *, valid_from AS changed_at FROM history WHERE valid_to IS NULL),
pr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY loaded_at DESC, born DESC NULLS LAST, country DESC NULLS LAST) AS k
  FROM person_rows WHERE name IS NOT NULL) WHERE k = 1),
mr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY loaded_at DESC, released DESC NULLS LAST, tagline DESC NULLS LAST) AS k
  FROM movie_rows WHERE title IS NOT NULL) WHERE k = 1),
p AS (SELECT n.*, r.born AS r_born, r.country, r.name IS NOT NULL AS met, r.name IS NOT NULL AND coalesce(n.changed_at < r.loaded_at, true) AS taken
  FROM nodes n LEFT JOIN pr r ON n.name = r.name WHERE n.label = 'Person'),
m AS (SELECT n.*, r.released AS r_released, r.tagline AS r_tagline, r.title IS NOT NULL AS met, r.title IS NOT NULL AND coalesce(n.changed_at < r.loaded_at, true) AS taken
  FROM nodes n LEFT JOIN mr r ON n.title = r.title WHERE n.label = 'Movie')
SELECT node_id, label, name, CASE WHEN taken THEN r_born ELSE born END AS born, CASE WHEN taken THEN country END AS country,
  title, released, tagline, CASE WHEN taken THEN 'table' ELSE 'graph' END AS source,
  met AND changed_at IS NOT NULL AND born IS DISTINCT FROM r_born AS conflict FROM p
UNION ALL SELECT node_id, label, name, born, NULL, title, CASE WHEN taken THEN r_released ELSE released END,
  CASE WHEN taken THEN r_tagline ELSE tagline END, CASE WHEN taken THEN 'table' ELSE 'graph' END,
  met AND changed_at IS NOT NULL AND (released IS DISTINCT FROM r_released OR tagline IS DISTINCT FROM r_tagline) FROM m
UNION ALL SELECT NULL, 'Person', name, born, country, NULL, NULL, NULL, 'table', false FROM pr
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.name = pr.name)
    AND NOT EXISTS (SELECT 1 FROM history h WHERE h.label = 'Person' AND h.name = pr.name AND h.valid_to >= pr.loaded_at)
UNION ALL SELECT NULL, 'Movie', NULL, NULL, NULL, title, released, tagline, 'table', false FROM mr
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.title = mr.title)
    AND NOT EXISTS (SELECT 1 FROM history h WHERE h.label = 'Movie' AND h.title = mr.title AND h.valid_to >= mr.loaded_at)
