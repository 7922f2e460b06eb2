"""txnlens: card-payment fraud and compliance data work on Apache Spark.

Raw payment messages are decoded into an append-only raw (bronze) table, typed
and scored into an enriched (silver) table, aggregated into daily, hourly and
per-location fraud marts (gold), and analysed for per-user spending outliers,
personal-data access and pipeline latency.  Every step is a DataFrame -> DataFrame
or Column -> Column function, shared by batch jobs and Structured Streaming.

Sub-packages:

* ``functions``  column expressions: JSON members, rules, masks, text matching
* ``sources``    readers and writers: message logs, tables, snapshots, reports
* ``operators``  DataFrame operators: ingest, enrich, marts, profiling, outliers,
                 audit, latency, masking views
* ``plans``      whole jobs over a folder of input tables
* ``streaming``  micro-batch versions of ingest, enrichment, dedupe and refresh
* ``sql``        the same rules stated as DuckDB SQL, to check the jobs against
"""

__version__ = "0.1.0"
