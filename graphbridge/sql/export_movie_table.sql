SELECT title, released, tagline FROM movie_nodes
