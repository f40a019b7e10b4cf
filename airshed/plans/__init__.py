"""Named queries that run the jobs against the tables in a data directory.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. If the job produces output, the query
writes it to a new path in the shared directory and reads it back. Streaming queries process all available data
and then stop. Each query module has a companion `_sql` module with equivalent DuckDB SQL, which the tests use
as a reference.
"""
