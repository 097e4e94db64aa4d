SELECT person AS source_name, movie AS target_title, roles, loaded_at FROM acted_in_rows
