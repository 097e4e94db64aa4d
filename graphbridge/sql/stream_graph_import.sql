WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY loaded_at DESC, born DESC NULLS LAST, country DESC NULLS LAST) AS k FROM person_rows WHERE name IS NOT NULL) WHERE k = 1),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY loaded_at DESC, released DESC NULLS LAST, tagline DESC NULLS LAST) AS k FROM movie_rows WHERE title IS NOT NULL) WHERE k = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person, movie ORDER BY loaded_at DESC, list_transform(roles, lambda x: CASE WHEN x IS NULL THEN '0' ELSE '1' || x END) DESC NULLS LAST) AS k FROM acted_in_rows) WHERE k = 1)
SELECT 'ACTED_IN_RT' AS type, person, born, country, movie, released, tagline, roles FROM a JOIN p ON name = person JOIN m ON title = movie
UNION ALL SELECT 'DIRECTED_RT', person, born, country, movie, released, tagline, NULL FROM (SELECT DISTINCT person, movie FROM directed_rows) JOIN p ON name = person JOIN m ON title = movie
