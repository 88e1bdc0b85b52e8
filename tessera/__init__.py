"""tessera: analytics jobs for trips, shop events, catalogs, playlists, filings and Q&A posts,
written as plain functions over Spark DataFrames.

Sub-packages:

* ``sources``   reading tables and files, imports, exports, stores
* ``functions`` column expressions (no Python UDFs)
* ``operators`` reusable table operators: lookups, top-k, samples, checks, vectors, models, publishing
* ``plans``     the jobs themselves, one module per domain
* ``streaming`` Structured Streaming versions of the ingest and metric jobs
"""

__version__ = "0.1.0"
