WITH a AS (SELECT person_id, count(DISTINCT movie_id) AS acted, count(*) AS c FROM acted_in_rels GROUP BY person_id),
d AS (SELECT person_id, count(DISTINCT movie_id) AS directed, count(*) AS c FROM directed_rels GROUP BY person_id)
SELECT p.node_id AS person_id, p.name, coalesce(a.acted, 0) AS acted, coalesce(d.directed, 0) AS directed,
       coalesce(a.c, 0) + coalesce(d.c, 0) AS credits
FROM person_nodes p LEFT JOIN a ON a.person_id = p.node_id LEFT JOIN d ON d.person_id = p.node_id
