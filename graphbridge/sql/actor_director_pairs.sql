WITH a AS (SELECT DISTINCT movie_id, person_id FROM acted_in_rels),
d AS (SELECT DISTINCT movie_id, person_id FROM directed_rels)
SELECT a.person_id AS actor_id, d.person_id AS director_id, count(*) AS movies
FROM a JOIN d ON a.movie_id = d.movie_id AND a.person_id <> d.person_id
GROUP BY a.person_id, d.person_id
