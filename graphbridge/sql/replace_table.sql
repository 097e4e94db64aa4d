SELECT name FROM person_nodes WHERE born >= 1990
