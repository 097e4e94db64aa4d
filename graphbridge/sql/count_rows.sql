SELECT count(*) AS n FROM acted_in_rels
