SELECT role, count(*) AS occurrences FROM (SELECT unnest(roles) AS role FROM acted_in_rels) GROUP BY role
