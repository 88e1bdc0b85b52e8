"""One catalog from two: all listings of a product are brought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_groups
from tessera.plans.catalog_candidates import similar_titles, titled_products
from tessera.session import checkpoint_dir
from tessera.sources.tables import read_table


SIDES = ("left", "right")


def _node(kind: str, column: str) -> Column:
    return F.struct(F.lit(kind).alias("side"), F.col(column).alias("id"))


def title_links(left: DataFrame, right: DataFrame, refused: DataFrame, least: float, few: int = 8) -> DataFrame:
    """Links (``id``, ``other``) that bring together the same listings as all pairs of similar titles, save those
    ``refused``, but far fewer: listings that differ in a model number alone would all meet one another.

    Two listings that share a word which at most ``few`` listings of either catalog have are compared directly. For
    all others only frequent words count, so listings with the same frequent words, and as many words in all, form
    a group, and groups are compared. Two similar groups are linked as a whole, each through a node of its own that
    sorts after all listings. That holds as long as fewer pairs are refused between them than the smaller one has
    members, for then both have a member without refusals, which ties the rest together. Other groups are taken
    apart into pairs."""
    checkpoint_dir(left.sparkSession)
    titles = [titled_products(df).distinct() for df in (left, right)]
    worded = [df.select("id", "words", F.explode("words").alias("word")) for df in titles]
    counts = [df.select("word", *[F.lit(int(s == i)).alias(f"n{i}") for i in (0, 1)]) for s, df in enumerate(worded)]
    shared = (counts[0].union(counts[1]).groupBy("word").agg(F.least(F.sum("n0"), F.sum("n1")).alias("n"))
              .where("n > 0").checkpoint())

    rare = [df.join(shared.where(F.col("n") <= few), "word").select(
        "word", F.col("id").alias(f"{side[0]}table_id"), F.col("words").alias(side)) for side, df in zip(SIDES, worded)]
    common = F.size(F.array_intersect("left", "right"))
    direct = rare[0].join(rare[1], "word").where(common / (F.size("left") + F.size("right") - common) >= least)

    members, groups, sizes = [], [], []
    for side, df in zip(SIDES, worded):
        # no title has a word with a blank, so what stands for a listing's other words is shared with nothing
        frequent = df.join(shared.where(F.col("n") > few), "word").groupBy("id", "words").agg(
            F.array_sort(F.collect_list("word")).alias("kept"))
        alike = frequent.select(F.col("id").alias(f"{side[0]}table_id"), F.concat("kept", F.array_repeat(
            F.lit(f"other {side}"), F.size("words") - F.size("kept"))).alias("words")).distinct().checkpoint()
        groups.append(alike.select("words").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint())
        members.append(alike.join(groups[-1].withColumnRenamed("id", f"{side}_id"), "words").drop("words").checkpoint())
        sizes.append(members[-1].groupBy(f"{side}_id").agg(F.count(F.lit(1)).alias(f"{side}_size")))
    against = (refused.join(members[0], "ltable_id").join(members[1], "rtable_id").groupBy("left_id", "right_id")
               .agg(F.count(F.lit(1)).alias("refused")))
    similar = (similar_titles(*groups, least).join(sizes[0], "left_id").join(sizes[1], "right_id")
               .join(against, ["left_id", "right_id"], "left")
               .select("left_id", "right_id", (F.coalesce("refused", F.lit(0)) < F.least("left_size", "right_size"))
                       .alias("whole")).checkpoint())
    whole = similar.where("whole")
    links = whole.select(_node("words left", "left_id").alias("id"), _node("words right", "right_id").alias("other"))
    for side, df in zip(SIDES, members):
        links = links.union(df.join(whole, f"{side}_id", "left_semi").select(
            _node(side, f"{side[0]}table_id"), _node(f"words {side}", f"{side}_id")))
    apart = similar.where("NOT whole").join(members[0], "left_id").join(members[1], "right_id")
    pairs = direct.select("ltable_id", "rtable_id").union(apart.select("ltable_id", "rtable_id")).distinct().join(
        refused, ["ltable_id", "rtable_id"], "left_anti")
    return links.union(pairs.select(_node("left", "ltable_id"), _node("right", "rtable_id")))


def unify_catalogs(left: DataFrame, right: DataFrame, labels: DataFrame, least: float = 0.6) -> DataFrame:
    """The product of every listing, named by its left listing with the smallest id (``master_side``,
    ``master_id``), and how many ``listings`` it has.

    Two listings are linked if their pair is labelled 1, or if their titles share at least ``least`` of their
    words and the pair is not labelled 0. Chains of links make one product. A right listing without links is a
    product of its own. Labels of listings that do not exist are ignored."""
    known = (labels.where("label = 1").select("ltable_id", "rtable_id")
             .join(left.select(F.col("id").alias("ltable_id")), "ltable_id", "left_semi")
             .join(right.select(F.col("id").alias("rtable_id")), "rtable_id", "left_semi")
             .select(_node("left", "ltable_id").alias("id"), _node("right", "rtable_id").alias("other")))
    refused = labels.where("label = 0").select("ltable_id", "rtable_id").distinct()
    links = known.union(title_links(left, right, refused, least))
    listings = left.select(_node("left", "id").alias("id")).union(right.select(_node("right", "id").alias("id")))
    placed = listings.join(connected_groups(links), "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    sizes = placed.groupBy("root").agg(F.count(F.lit(1)).alias("listings"))
    return placed.join(sizes, "root").select("id.side", "id.id", F.col("root.side").alias("master_side"),
                                             F.col("root.id").alias("master_id"), "listings")


def unified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_catalogs(*(read_table(spark, data_dir, t) for t in ("catalog_left", "catalog_right", "product_pairs")))
