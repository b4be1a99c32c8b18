"""Built-in analytical queries over a directory of tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that also write files accept
an `output` directory, which defaults to session-scoped temporary storage.
Each `*_sql` module holds the DuckDB SQL reference queries used to test its matching query module.
"""
