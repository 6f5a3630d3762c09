"""Jobs over a folder of tables.

Each ``run_*(spark, tables_dir)`` function reads the tables it needs,
composes operators and returns a DataFrame; ``study`` holds the settings.
The ``*_sql`` modules state in DuckDB SQL what the matching jobs return;
the tests compare the two.
"""
