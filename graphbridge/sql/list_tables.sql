SELECT * FROM (VALUES ('person'), ('movie'), ('acted_in'), ('directed')) AS t(table_name)
