"""Back-office data pipelines, one package per domain.

In each package, `jobs` contains the jobs that write output, `queries` the predefined queries over a
data directory, and `duckdb_sql` the equivalent reference SQL that the tests compare results against.
The other modules contain DataFrame transformations.
"""
