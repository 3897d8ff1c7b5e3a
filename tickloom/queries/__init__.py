"""Built-in queries that run the library on a folder of market data tables.

Every query is a function of `(spark, sf_dir)`, where `sf_dir` contains the tables described in
`tickloom.sources.tables`. Queries that write output use a new folder under `spark.checkpoint.dir`.
The `*_SQL` constant next to a query is its reference implementation in DuckDB SQL, and the tests
compare the two results.
"""
