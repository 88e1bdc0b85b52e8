"""The fixed split into rows for training and rows held out for measuring accuracy."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(id_col: str) -> Column:
    """True for a fifth of all ids, by their checksum; models never learn from these rows."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))
