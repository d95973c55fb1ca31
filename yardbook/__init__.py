"""yardbook: livestock-auction bookkeeping on Apache Spark.

The package turns the tables of an auction house (days, sales, clients,
registrations, lots, result entries, upload files and an access log) into
reports, ledgers, validations and audits with the DataFrame API.  Every
operator is a function from DataFrames to DataFrames; the ``plans`` package
wires them to table folders and writes their outputs, and ``streaming`` keeps
the ledgers current with Structured Streaming.

``python -m yardbook --list`` lists the jobs; ``python -m yardbook <job>
<tables_dir> --out <path>`` runs one.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
