"""The jobs, one module per domain.

Each module has plain functions of DataFrames (the reusable steps) and job functions taking
``(spark, data_dir)`` that read the tables they need from ``data_dir``, run the steps and, where
the job stores a table, take an optional ``store`` folder. Jobs that call a model also take a
backend (or embedder) factory."""
