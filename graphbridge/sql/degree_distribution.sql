WITH e AS (SELECT person_id FROM acted_in_rels UNION ALL SELECT person_id FROM directed_rels),
d AS (SELECT p.node_id, count(e.person_id) AS degree FROM person_nodes p LEFT JOIN e ON e.person_id = p.node_id GROUP BY p.node_id)
SELECT degree, count(*) AS persons FROM d GROUP BY degree
