SELECT 'Person' AS label, name AS key, count(*) AS nodes FROM person_nodes GROUP BY name HAVING count(*) >= 2 OR name IS NULL
UNION ALL
SELECT 'Movie', title, count(*) FROM movie_nodes GROUP BY title HAVING count(*) >= 2 OR title IS NULL
