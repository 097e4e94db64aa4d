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
spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY node_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions)
SELECT node_id, label, name, born, title, released, tagline, valid_from, valid_to FROM spans WHERE op <> 'delete'
