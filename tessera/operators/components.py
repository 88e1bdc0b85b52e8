"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links`` (columns ``id`` and ``other``, of one sortable type): ``root`` is
    the smallest id that it is connected with, through any number of links. Links of an id with itself count
    for nothing.

    In each pass an id, and the root it has so far, take over the smallest root among the id's neighbours, then
    roots are followed one step further. Long chains therefore need few passes. What a pass finds is stored in
    the shared checkpoint folder."""
    checkpoint_dir(links.sparkSession)
    links = links.select("id", "other").where("id != other")
    links = links.union(links.select("other", "id")).distinct().checkpoint()
    found = links.groupBy("id").agg(F.least("id", F.min("other")).alias("root")).checkpoint()
    while True:
        beside = found.select(F.col("id").alias("other"), F.col("root").alias("near"))
        offers = links.join(beside, "other").groupBy("id").agg(F.min("near").alias("near")).join(found, "id")
        offers = (offers.select("id", "near").union(offers.select("root", "near"))
                  .groupBy("id").agg(F.min("near").alias("near")))
        taken = found.join(offers, "id").select("id", F.col("root").alias("before"),
                                                F.least("root", "near").alias("root")).checkpoint()
        further = taken.select(F.col("id").alias("root"), F.col("root").alias("next"))
        passed = taken.join(further, "root").select("id", "before", F.col("next").alias("root")).checkpoint()
        found = passed.select("id", "root")
        if passed.where("root != before").isEmpty():
            return found
