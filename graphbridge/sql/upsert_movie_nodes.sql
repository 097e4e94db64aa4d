WITH batch AS (
  SELECT title, released, tagline FROM (
    SELECT *, row_number() OVER (PARTITION BY title
      ORDER BY loaded_at DESC, released DESC NULLS LAST, tagline DESC NULLS LAST) AS rn
    FROM movie_rows WHERE title IS NOT NULL) WHERE rn = 1)
SELECT n.title,
       CASE WHEN b.title IS NOT NULL THEN b.released ELSE n.released END AS released,
       CASE WHEN b.title IS NOT NULL THEN b.tagline ELSE n.tagline END AS tagline,
       true AS existed
FROM movie_nodes n LEFT JOIN batch b ON n.title = b.title
UNION ALL
SELECT title, released, tagline, false FROM batch WHERE title NOT IN (SELECT title FROM movie_nodes WHERE title IS NOT NULL)
