SELECT 'person_rows' AS table_name,
  (SELECT count(*) FROM person_rows) AS rows,
  (SELECT count(*) FROM person_rows WHERE name IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT name FROM person_rows WHERE name IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT name FROM person_rows WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM person_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_rows)) AS duplicate_rows,
  (SELECT count(*) FROM person_rows WHERE coalesce(regexp_matches(name, '^[\x{09}-\x{0D}\x{85}\pZ]|[\x{09}-\x{0D}\x{85}\pZ]$'), false)) AS padded_keys
UNION ALL
SELECT 'movie_rows' AS table_name,
  (SELECT count(*) FROM movie_rows) AS rows,
  (SELECT count(*) FROM movie_rows WHERE title IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT title FROM movie_rows WHERE title IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT title FROM movie_rows WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM movie_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_rows)) AS duplicate_rows,
  (SELECT count(*) FROM movie_rows WHERE coalesce(regexp_matches(title, '^[\x{09}-\x{0D}\x{85}\pZ]|[\x{09}-\x{0D}\x{85}\pZ]$'), false)) AS padded_keys
UNION ALL
SELECT 'acted_in_rows' AS table_name,
  (SELECT count(*) FROM acted_in_rows) AS rows,
  (SELECT count(*) FROM acted_in_rows WHERE person IS NULL OR movie IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT person, movie FROM acted_in_rows WHERE person IS NOT NULL AND movie IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT person, movie FROM acted_in_rows WHERE person IS NOT NULL AND movie IS NOT NULL GROUP BY person, movie HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM acted_in_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM acted_in_rows)) AS duplicate_rows,
  (SELECT count(*) FROM acted_in_rows WHERE coalesce(regexp_matches(person, '^[\x{09}-\x{0D}\x{85}\pZ]|[\x{09}-\x{0D}\x{85}\pZ]$'), false) OR coalesce(regexp_matches(movie, '^[\x{09}-\x{0D}\x{85}\pZ]|[\x{09}-\x{0D}\x{85}\pZ]$'), false)) AS padded_keys
UNION ALL
SELECT 'directed_rows' AS table_name,
  (SELECT count(*) FROM directed_rows) AS rows,
  (SELECT count(*) FROM directed_rows WHERE person IS NULL OR movie IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT person, movie FROM directed_rows WHERE person IS NOT NULL AND movie IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT person, movie FROM directed_rows WHERE person IS NOT NULL AND movie IS NOT NULL GROUP BY person, movie HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM directed_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM directed_rows)) AS duplicate_rows,
  (SELECT count(*) FROM directed_rows WHERE coalesce(regexp_matches(person, '^[\x{09}-\x{0D}\x{85}\pZ]|[\x{09}-\x{0D}\x{85}\pZ]$'), false) OR coalesce(regexp_matches(movie, '^[\x{09}-\x{0D}\x{85}\pZ]|[\x{09}-\x{0D}\x{85}\pZ]$'), false)) AS padded_keys
