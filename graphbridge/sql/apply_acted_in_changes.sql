WITH ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at, tx_id DESC NULLS LAST, committed_at DESC NULLS LAST, op DESC NULLS LAST, kind DESC NULLS LAST, label DESC NULLS LAST, node_id DESC NULLS LAST, rel_id DESC NULLS LAST, start_id DESC NULLS LAST, end_id DESC NULLS LAST, props DESC NULLS LAST) AS k FROM graph_changes) WHERE k = 1),
nw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY committed_at DESC, change_id DESC) AS r
       FROM ch WHERE kind = 'node' AND node_id IS NOT NULL) WHERE r = 1),
base AS (SELECT node_id, 'Person' AS label, name, born, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS BIGINT) AS released, CAST(NULL AS VARCHAR) AS tagline FROM person_nodes
  UNION ALL SELECT node_id, 'Movie', NULL, NULL, title, released, tagline FROM movie_nodes),
nodes AS (
  SELECT * FROM base WHERE node_id NOT IN (SELECT node_id FROM nw)
  UNION ALL
  SELECT node_id, label,
    CASE WHEN label = 'Person' THEN props.name END, CASE WHEN label = 'Person' THEN props.born END,
    CASE WHEN label = 'Movie' THEN props.title END, CASE WHEN label = 'Movie' THEN props.released END,
    CASE WHEN label = 'Movie' THEN props.tagline END
  FROM nw WHERE op <> 'delete'),
rw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rel_id ORDER BY committed_at DESC, change_id DESC) AS r
       FROM ch WHERE kind = 'relationship' AND label = 'ACTED_IN' AND rel_id IS NOT NULL) WHERE r = 1),
rels AS (
  SELECT rel_id, person_id, movie_id, roles FROM acted_in_rels WHERE rel_id NOT IN (SELECT rel_id FROM rw)
  UNION ALL SELECT rel_id, start_id, end_id, props.roles FROM rw WHERE op <> 'delete'),
live AS (SELECT * FROM rels
  WHERE person_id IN (SELECT node_id FROM nodes WHERE label = 'Person') AND movie_id IN (SELECT node_id FROM nodes WHERE label = 'Movie'))
SELECT * FROM live
