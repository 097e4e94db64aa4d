SELECT born, count(*) AS n FROM person_nodes GROUP BY born
