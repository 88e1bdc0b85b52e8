"""Exporting query results as folders of CSV, JSON Lines or Parquet files. Each export replaces
what was at the target once it is complete and returns the folder read back with the result's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.sources.stores import replace_folder


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """CSV with a header: fields holding a comma, quote or line break are quoted and quotes
    doubled; null is an empty unquoted field and empty text a quoted empty field."""
    writer = (df.write.option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    replace_folder(df.sparkSession, path, writer.csv)
    # the reader's null marker must differ from the empty value to tell null from ""
    return (df.sparkSession.read.schema(df.schema).option("header", True)
            .option("multiLine", True).option("escape", '"').option("nullValue", "\u0000")
            .csv(path))


def export_jsonl(df: DataFrame, path: str) -> DataFrame:
    """JSON Lines (one object per line, dates as yyyy-MM-dd, nulls left out)."""
    replace_folder(df.sparkSession, path, df.write.option("dateFormat", "yyyy-MM-dd").json)
    return df.sparkSession.read.schema(df.schema).option("dateFormat", "yyyy-MM-dd").json(path)


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Parquet files (timestamps as UTC instants with microsecond precision)."""
    replace_folder(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)
