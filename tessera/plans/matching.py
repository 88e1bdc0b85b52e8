"""Product matching jobs: serialize priced catalog rows, choose balanced labelled pairs, ask a
user-supplied model whether each pair is one product, and review the answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import (first_segment, or_empty, parse_yes_no, price_range,
                                       seeded_unit_hash, valid_price)
from tessera.operators.inference import BackendFactory, infer_and_store
from tessera.operators.relational import rank_rows, top_k_per_group
from tessera.sources.imports import ingest_csv
from tessera.sources.stores import resolve_root, store_table
from tessera.sources.tables import read_table

CATALOG_SCHEMA = ("id bigint, title string, category string, brand string, modelno string, "
                  "price double")

# Two worked examples shown to the model before each pair: one match, one non-match.
MATCH_PROMPT = (
    "Decide whether two product descriptions from different shops name the same product.\n"
    "Answer with one word: yes or no.\n\n"
    "Example 1\n"
    "Product A: Title: acme 40in led tv model x40 Category: electronics Price range: 1000 "
    "Brand: acme\n"
    "Product B: Title: Acme X40 40-inch LED television Category: tv Price range: 1000 "
    "Brand: Acme\n"
    "Answer: yes\n\n"
    "Example 2\n"
    "Product A: Title: zeta wireless mouse m2 Category: computers Price range: 100 Brand: zeta\n"
    "Product B: Title: zeta mechanical keyboard k7 Category: computers Price range: 100 "
    "Brand: zeta\n"
    "Answer: no\n\n"
    "Now the pair to decide\n"
    "Product A: %s\n"
    "Product B: %s\n"
    "Answer:")


def serialize_products(catalog: DataFrame, side: str) -> DataFrame:
    """Priced rows as one labelled text each: side, id, serialized_product, brand."""
    priced = catalog.where(valid_price("price"))
    text = F.concat(F.lit("Title: "), or_empty("title"),
                    F.lit(" Category: "), or_empty(first_segment("category")),
                    F.lit(" Price range: "), or_empty(price_range("price")),
                    F.lit(" Brand: "), or_empty("brand"))
    return priced.select(F.lit(side).alias("side"), "id", text.alias("serialized_product"),
                         "brand")


def serialized_products(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores ``serialized_left`` and ``serialized_right`` and returns both."""
    root = resolve_root(spark, store)
    left = store_table(serialize_products(read_table(spark, data_dir, "catalog_left"), "left"),
                       root, "serialized_left")
    right = store_table(serialize_products(read_table(spark, data_dir, "catalog_right"), "right"),
                        root, "serialized_right")
    return left.unionByName(right)


def balanced_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame, max_k: int = 100,
                   seed: int = 42) -> DataFrame:
    """Up to ``max_k`` pairs of each label chosen by a seeded hash, then kept only where both
    products were serialized. The choice is a per-label top-k (each task sends at most ``max_k``
    rows per label to the final step), so few pairs meet the catalogs."""
    h = seeded_unit_hash(seed, "ltable_id", "rtable_id")
    chosen = top_k_per_group(pairs.withColumn("_h", h), ["label"],
                             [F.col("_h"), F.col("ltable_id"), F.col("rtable_id")], max_k,
                             "_rank").drop("_h", "_rank")
    lt = left.select(F.col("id").alias("ltable_id"), F.col("serialized_product").alias(
        "left_product"), F.col("brand").alias("left_brand"))
    rt = right.select(F.col("id").alias("rtable_id"), F.col("serialized_product").alias(
        "right_product"), F.col("brand").alias("right_brand"))
    return (chosen.join(lt, "ltable_id").join(rt, "rtable_id")
            .select(F.col("ltable_id").alias("left_id"), F.col("rtable_id").alias("right_id"),
                    (F.col("label") == 1).alias("label"), "left_product", "right_product",
                    "left_brand", "right_brand"))


def balanced_match_pairs(spark: SparkSession, data_dir: str, max_k: int = 100,
                         seed: int = 42) -> DataFrame:
    return balanced_pairs(
        read_table(spark, data_dir, "product_pairs"),
        serialize_products(read_table(spark, data_dir, "catalog_left"), "left"),
        serialize_products(read_table(spark, data_dir, "catalog_right"), "right"), max_k, seed)


def llm_matches(pairs: DataFrame, factory: BackendFactory, path: str, workers: int = 4,
                retries: int = 5, base_wait: float = 5.0) -> DataFrame:
    """One prompt and one model call per pair; ``prediction`` is true only for a reply whose
    first word is 'yes'. Stored once at ``path`` (the matches table)."""
    prompts = pairs.withColumn("_prompt", F.format_string(MATCH_PROMPT, or_empty("left_product"),
                                                          or_empty("right_product")))
    answered = infer_and_store(prompts, "_prompt", factory, path, out_col="_reply",
                               error_col="_error", workers=workers, retries=retries,
                               base_wait=base_wait)
    return answered.select(*pairs.columns, parse_yes_no("_reply").alias("prediction"))


def product_llm_matches(spark: SparkSession, data_dir: str, factory: BackendFactory,
                        store: str | None = None, max_k: int = 100, workers: int = 4,
                        retries: int = 5, base_wait: float = 5.0) -> DataFrame:
    """Balanced pairs answered by the model; stores the matches table ``matches``."""
    root = resolve_root(spark, store)
    answered = llm_matches(balanced_match_pairs(spark, data_dir, max_k), factory,
                           f"{root}/matches_raw", workers, retries, base_wait)
    return store_table(answered, root, "matches")


def mismatches(matches: DataFrame) -> DataFrame:
    """Pairs where the model and the label disagree."""
    return (matches.where(F.col("prediction") != F.col("label"))
            .select("right_product", "left_product", "prediction", "label"))


def brand_counts(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent left brands (null is a brand of its own), ranked."""
    counts = matches.groupBy("left_brand").agg(F.count(F.lit(1)).alias("count"))
    return rank_rows(counts, [F.desc("count"), F.asc_nulls_last("left_brand")], limit=k)


CATALOG_CSV = ("`ID` bigint, `Title` string, `Category` string, `Brand` string, `Model No` string, "
               "`Price` double")


def read_catalog_csvs(spark: SparkSession, left_path: str, right_path: str,
                      store: str | None = None) -> DataFrame:
    """Load the two catalogs delivered as CSV (header, quoted fields, names
    normalized), store each as Parquet, and return both tagged by source."""
    root = resolve_root(spark, store)
    out = None
    for source, path in (("left", left_path), ("right", right_path)):
        df = ingest_csv(spark, path, CATALOG_CSV)
        typed = df.select(F.col("id").cast("bigint").alias("id"),
                          F.col("title").cast("string").alias("title"),
                          F.col("category").cast("string").alias("category"),
                          F.col("brand").cast("string").alias("brand"),
                          F.col("model_no").cast("string").alias("model_no"),
                          F.col("price").cast("double").alias("price"))
        stored = store_table(typed, root, f"catalog_{source}_csv")
        tagged = stored.select(F.lit(source).alias("source"), *typed.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


SERIALIZED_PRODUCTS_SQL = """
WITH c AS (SELECT 'left' AS side, * FROM catalog_left UNION ALL
           SELECT 'right' AS side, * FROM catalog_right)
SELECT side, id,
  'Title: ' || coalesce(title, '') || ' Category: ' || coalesce(split_part(category, '-', 1), '')
  || ' Price range: ' || CASE WHEN ceil(log10(price)) >= 0
                             THEN '1' || repeat('0', ceil(log10(price))::INT)
                             ELSE '0.' || repeat('0', (-ceil(log10(price)) - 1)::INT) || '1' END
  || ' Brand: ' || coalesce(brand, '') AS serialized_product,
  brand
FROM c WHERE price IS NOT NULL AND price > 0 AND price::VARCHAR NOT ILIKE '%nan%'
"""

BALANCED_MATCH_PAIRS_SQL = """
WITH s AS (""" + SERIALIZED_PRODUCTS_SQL + """),
h AS (SELECT *, ('0x' || substr(md5(concat_ws(':', '42', ltable_id::VARCHAR,
                                               rtable_id::VARCHAR)), 1, 8))::BIGINT AS hv
      FROM product_pairs),
chosen AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY label
                                                      ORDER BY hv, ltable_id, rtable_id) <= 100)
SELECT c.ltable_id AS left_id, c.rtable_id AS right_id, c.label = 1 AS label,
       l.serialized_product AS left_product, r.serialized_product AS right_product,
       l.brand AS left_brand, r.brand AS right_brand
FROM chosen c JOIN s l ON l.side = 'left' AND l.id = c.ltable_id
              JOIN s r ON r.side = 'right' AND r.id = c.rtable_id
"""

CATALOG_CSV_INGEST_SQL = """
SELECT 'left' AS source, id, title, category, brand, modelno AS model_no, price FROM catalog_left
UNION ALL
SELECT 'right', id, title, category, brand, modelno, price FROM catalog_right
"""
