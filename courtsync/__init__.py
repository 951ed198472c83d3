"""courtsync: incremental collection and reconciliation of sports statistics on Spark.

Master tables say which games, players and teams exist. Stored tables say what has
been collected. The library works out, as ordinary DataFrame plans, which requests
are still needed, decodes landed API responses into tables, merges masters and the
failure ledger, and reports how complete every table is.

Layout:
  functions/  column expressions (seasons, keys, column names, error classes, checks)
  sources/    table reads with declared schemas, payload decoding, fetching, storage
  operators/  table-to-table operators (gaps, shaping, merges, audits)
  plans/      jobs over a folder of tables, each returning a DataFrame
  streaming/  Structured Streaming versions of the incremental jobs

Start with ``plans.audit_jobs.completeness_report`` (how complete is each endpoint),
``plans.requests.request_backlog`` (what is still to fetch) and
``plans.collect_jobs.sync_endpoint`` (fetch, land, store and record one endpoint).
"""

__version__ = "0.1.0"
