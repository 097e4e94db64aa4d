SELECT released, count(*) AS movies FROM movie_nodes GROUP BY released
