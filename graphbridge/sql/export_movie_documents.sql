SELECT node_id AS movie_id, title, released, tagline,
  coalesce((SELECT list({'person_id': person_id, 'name': name, 'roles': roles} ORDER BY rel_id) FROM acted_in_rels r LEFT JOIN person_nodes p ON p.node_id = person_id WHERE movie_id = m.node_id), []) AS actors,
  coalesce((SELECT list({'person_id': person_id, 'name': name} ORDER BY rel_id) FROM directed_rels r LEFT JOIN person_nodes p ON p.node_id = person_id WHERE movie_id = m.node_id), []) AS directors
FROM movie_nodes m
