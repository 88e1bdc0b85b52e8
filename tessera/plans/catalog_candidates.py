"""Pairs of similar product titles across two catalogs, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import valid_price
from tessera.session import checkpoint_dir
from tessera.sources.tables import read_table


def title_words(title: Column) -> Column:
    """The distinct words of a title in lower case, sorted."""
    return F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower(title), r"[ \t\r\n]+"), "")))


def _numbered(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides' word lists as ``n``, how many words a list has, and ``shared``, the numbers of those words that
    the other side has as well, ordered by how many pairs of lists they would bring together."""
    sides = [df.select(F.explode("words").alias("word"), *[F.lit(int(s == i)).alias(f"n{i}") for i in (0, 1)])
             for s, df in enumerate((left, right))]
    words = (sides[0].union(sides[1]).groupBy("word").agg((F.sum("n0") * F.sum("n1")).alias("pairs"))
             .where("pairs > 0").withColumn("number", F.monotonically_increasing_id()).checkpoint())
    return tuple(df.select("id", F.size("words").alias("n"), F.explode("words").alias("word")).join(words, "word")
                 .groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("pairs", "number"))).alias("found"))
                 .select("id", "n", F.col("found.number").alias("shared")) for df in (left, right))


def similar_titles(left: DataFrame, right: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of word lists (columns ``id`` and ``words`` of both sides) of which at least the share ``least`` of all
    words is common: ``left_id``, ``right_id`` and ``similarity``.

    The lengths of two lists tell how many words they must have in common, ``need``. Without need - t words at the
    end of either list, at least t common ones are left. So only lists that meet in t of their rarest words are
    compared, and only at the first t they share, so no pair comes twice. Single words bring far too many lists
    together, as titles are made of a few kinds of them; four together are rare."""
    left, right = (df.checkpoint() for df in _numbered(left, right))
    lengths = [F.array(*[F.lit(r["n"]) for r in df.select("n").distinct().collect()]).cast("array<int>")
               for df in (left, right)]
    # a little less than the bounds, so that rounding never hides a pair
    need = lambda a, b: F.ceil((a + b) * (least / (1 + least)) - 1e-9).cast("int")
    fits = lambda a, b: F.least(a, b) >= F.greatest(a, b) * least - 1e-9
    together = lambda n: F.when(n <= 3, n).when(n <= 12, 4).when(n <= 30, 2).otherwise(1)

    def rarest(n: Column, shared: Column, need: Column) -> Column:
        """The shared ones of a list's first n - need + t words. Words that only one side has come before them."""
        return F.slice(shared, 1, F.greatest(F.size(shared) - need + together(need), F.lit(0)))

    def side(lists: DataFrame, name: str, others: Column) -> DataFrame:
        rows = lists.withColumn("need", F.explode(F.array_distinct(F.transform(
            F.filter(others, lambda m: fits(F.col("n"), m)), lambda m: need(F.col("n"), m)))))
        rows = rows.withColumn("first", rarest(F.col("n"), F.col("shared"), F.col("need"))).withColumn(
            "t", together(F.col("need")))
        # all choices of t words, grown word by word
        chosen = F.expr("""filter(aggregate(first, array(cast(array() AS array<bigint>)), (found, x) -> concat(found,
                           transform(filter(found, c -> size(c) < t), c -> concat(c, array(x))))), c -> size(c) = t)""")
        keys = F.array_distinct(F.transform(chosen, lambda c: F.xxhash64(c)))
        return rows.select("need", F.explode(keys).alias("key"),
                           *[F.col(c).alias(f"{name}_{c}") for c in ("id", "n", "shared")])

    a, b, wanted = F.col("left_n"), F.col("right_n"), F.col("need")
    met = F.array_intersect(rarest(a, F.col("left_shared"), wanted), rarest(b, F.col("right_shared"), wanted))
    common = F.size(F.array_intersect("left_shared", "right_shared"))
    return (side(left, "left", lengths[1]).join(side(right, "right", lengths[0]), ["need", "key"])
            .where(fits(a, b) & (wanted == need(a, b)) & (F.xxhash64(F.slice(met, 1, together(wanted))) == F.col("key")))
            .select("left_id", "right_id", (common / (a + b - common)).alias("similarity"))
            .where(F.col("similarity") >= least))


def titled_products(catalog: DataFrame) -> DataFrame:
    """``id`` and ``words`` of the priced products whose titles have any words."""
    return catalog.where(valid_price("price")).select("id", title_words(F.col("title")).alias("words")).where(
        F.size("words") > 0)


def match_candidates(left: DataFrame, right: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Priced products of both catalogs with similar titles, and the label of each pair that has one.

    Case, order and repetition of words and extra blanks make no difference; a title without words is in no
    pair. Products with the same words are compared once."""
    checkpoint_dir(left.sparkSession)
    a, b = titled_products(left), titled_products(right)
    lists = [df.select("words").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint() for df in (a, b)]
    members = [df.withColumnRenamed("id", f"{side[0]}table_id").join(of, "words").select(
        F.col("id").alias(f"{side}_id"), f"{side[0]}table_id") for side, df, of in zip(("left", "right"), (a, b), lists)]
    known = labels.select("ltable_id", "rtable_id", "label").dropDuplicates(["ltable_id", "rtable_id"])
    return (similar_titles(*lists, least).join(members[0], "left_id").join(members[1], "right_id")
            .join(known, ["ltable_id", "rtable_id"], "left")
            .select("ltable_id", "rtable_id", "similarity", "label"))


def catalog_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_candidates(*(read_table(spark, data_dir, t) for t in ("catalog_left", "catalog_right", "product_pairs")))


CATALOG_MATCH_CANDIDATES_SQL = """
WITH w AS (SELECT side, id, list_distinct(list_filter(regexp_split_to_array(lower(title), '[ \\t\\r\\n]+'),
                                                      lambda x: x <> '')) AS w
           FROM (SELECT 'l' AS side, * FROM catalog_left UNION ALL SELECT 'r', * FROM catalog_right)
           WHERE price > 0 AND NOT isnan(price)),
p AS (SELECT l.id AS ltable_id, r.id AS rtable_id, len(list_intersect(l.w, r.w)) AS n, len(l.w) + len(r.w) AS m
      FROM w l, w r WHERE l.side = 'l' AND r.side = 'r' AND len(l.w) > 0 AND len(r.w) > 0)
SELECT ltable_id, rtable_id, n / (m - n) AS similarity, label
FROM p LEFT JOIN (SELECT DISTINCT ltable_id, rtable_id, label FROM product_pairs) USING (ltable_id, rtable_id)
WHERE n / (m - n) >= 0.5
"""
