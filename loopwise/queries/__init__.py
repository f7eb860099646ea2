"""Built-in queries over a directory of input tables. Each query is a function of `(spark, data_dir)`.

Queries that need a store create one under the checkpoint directory. Queries that can be expressed in SQL
are followed by a constant with a simple DuckDB reference implementation, and the tests compare the two.
"""
