SELECT title AS film, released AS year FROM movie_nodes
