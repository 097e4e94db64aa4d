WITH x AS (SELECT DISTINCT movie_id, person_id FROM acted_in_rels)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared
FROM x a JOIN x b ON a.movie_id = b.movie_id AND a.person_id < b.person_id
GROUP BY a.person_id, b.person_id
