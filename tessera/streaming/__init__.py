"""Structured Streaming jobs over landed Parquet files: exactly-once ingest, the clean step,
hour-by-brand measures, metric tables kept equal to a full recomputation, and daily trip stats.

Every job takes a ``checkpoint`` folder; restarting with the same folder resumes where the
previous run stopped, so no file is lost or loaded twice. ``trigger`` is a dict passed to
``DataStreamWriter.trigger`` (default ``{'availableNow': True}``: process what has landed, then
stop; use ``{'processingTime': '300 seconds'}`` to keep running)."""
