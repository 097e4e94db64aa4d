SELECT row_number() OVER (ORDER BY released NULLS FIRST, title NULLS FIRST, tagline NULLS FIRST) AS position,
       title, released, tagline
FROM movie_nodes
