"""Jobs over a folder of auction tables.

Each job takes ``(spark, tables_dir)``, runs its operators over the tables in
that folder, performs its writes (views, table snapshots, quarantine files)
under the session's shared checkpoint folder, and returns its result as a
DataFrame.  Jobs whose result can be stated in SQL carry that SQL beside them
as a constant, for DuckDB over the same tables; the tests compare the two.
"""
