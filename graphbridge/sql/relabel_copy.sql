SELECT 'Person' AS label, count(*) AS n FROM person_nodes
UNION ALL SELECT 'PersonRT', count(DISTINCT name) FROM person_rows
