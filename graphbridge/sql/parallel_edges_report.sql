SELECT 'ACTED_IN' AS type, person_id, movie_id, count(*) AS rels, count(DISTINCT struct_pack(v := roles)) AS distinct_roles
FROM acted_in_rels GROUP BY person_id, movie_id HAVING count(*) >= 2
UNION ALL
SELECT 'DIRECTED', person_id, movie_id, count(*), CAST(NULL AS BIGINT) FROM directed_rels GROUP BY person_id, movie_id HAVING count(*) >= 2
