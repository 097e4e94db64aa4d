WITH pn AS (SELECT DISTINCT name FROM person_rows WHERE name IS NOT NULL),
mn AS (SELECT DISTINCT title FROM movie_rows WHERE title IS NOT NULL)
SELECT 'PersonRT' AS element, (SELECT count(*) FROM pn) AS written,
       (SELECT count(*) FROM person_rows WHERE name IS NULL) AS rejected
UNION ALL SELECT 'MovieRT', (SELECT count(*) FROM mn), (SELECT count(*) FROM movie_rows WHERE title IS NULL)
UNION ALL SELECT 'ACTED_IN_RT',
  (SELECT count(*) FROM (SELECT DISTINCT person, movie FROM acted_in_rows
     WHERE person IN (SELECT name FROM pn) AND movie IN (SELECT title FROM mn))),
  (SELECT count(*) FROM acted_in_rows
     WHERE person IS NULL OR movie IS NULL OR person NOT IN (SELECT name FROM pn) OR movie NOT IN (SELECT title FROM mn))
UNION ALL SELECT 'DIRECTED_RT',
  (SELECT count(*) FROM (SELECT DISTINCT person, movie FROM directed_rows
     WHERE person IN (SELECT name FROM pn) AND movie IN (SELECT title FROM mn))),
  (SELECT count(*) FROM directed_rows
     WHERE person IS NULL OR movie IS NULL OR person NOT IN (SELECT name FROM pn) OR movie NOT IN (SELECT title FROM mn))
