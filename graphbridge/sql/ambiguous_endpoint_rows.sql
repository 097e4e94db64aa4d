WITH pc AS (SELECT name, count(*) AS c FROM person_nodes WHERE name IS NOT NULL GROUP BY name),
mc AS (SELECT title, count(*) AS c FROM movie_nodes WHERE title IS NOT NULL GROUP BY title)
SELECT r.person, r.movie, r.loaded_at, coalesce(pc.c, 0) AS person_matches, coalesce(mc.c, 0) AS movie_matches
FROM acted_in_rows r LEFT JOIN pc ON r.person = pc.name LEFT JOIN mc ON r.movie = mc.title
WHERE coalesce(pc.c, 0) >= 1 AND coalesce(mc.c, 0) >= 1 AND (pc.c >= 2 OR mc.c >= 2)
