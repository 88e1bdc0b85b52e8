import random
import time

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import parse_yes_no, price_range
from tessera.operators.inference import RateLimited, infer
from tessera.plans import matching
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("job,sql", [
    (matching.serialized_products, matching.SERIALIZED_PRODUCTS_SQL),
    (matching.balanced_match_pairs, matching.BALANCED_MATCH_PAIRS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matching_tables_match_sql(spark, request, which, job, sql, scratch):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d, store=scratch) if "store" in job.__code__.co_varnames
                else job(spark, d), d, sql)


def test_price_range_and_yes_no(spark):
    prices = spark.createDataFrame([(0.05,), (0.99,), (1.0,), (100.0,), (100.01,), (7e6,)], "p double")
    assert [r[0] for r in prices.select(price_range("p")).collect()] == \
        ["0.1", "1", "1", "100", "1000", "10000000"]
    replies = spark.createDataFrame([(" Yes.",), ("yes, same",), ("YES;",), ("no",), (None,),
                                     ("\n\tyes\n",), ("yesterday",), ("maybe yes",)], "r string")
    assert [r[0] for r in replies.select(parse_yes_no("r")).collect()] == \
        [True, True, True, False, False, True, False, False]


def slow_echo():                      # replies out of order, sometimes rate limited
    seen = set()

    def answer(prompt):
        time.sleep(random.random() / 50)
        if prompt.endswith("7") and prompt not in seen:
            seen.add(prompt)
            raise RateLimited("busy")
        if prompt == "p13":
            raise ValueError("model error")
        return f"reply to {prompt}"
    return answer


def test_infer_keeps_rows_and_retries(spark):
    df = spark.range(0, 60).select(F.format_string("p%d", "id").alias("prompt"), "id").repartition(3)
    waits = []
    out = infer(df, "prompt", slow_echo, workers=8, base_wait=0.001,
                sleep=lambda s: waits.append(s)).collect()
    assert len(out) == 60
    for r in out:
        if r.prompt == "p13":
            assert r.response is None and "model error" in r.error
        else:
            assert r.response == f"reply to {r.prompt}" and r.error is None


def test_matches_one_call_per_row(spark, sf001, scratch):
    def same_brand():                  # stand-in model for the test: yes when brands agree
        def answer(prompt):
            lines = [ln for ln in prompt.splitlines() if ln.startswith("Product ")][-2:]
            brands = [ln.rsplit("Brand:", 1)[-1].strip().lower() for ln in lines]
            return "Yes" if brands[0] and brands[0] == brands[1] else "no"
        return answer
    matches = matching.product_llm_matches(spark, sf001, same_brand, store=scratch, base_wait=0)
    pairs = matching.balanced_match_pairs(spark, sf001)
    assert matches.count() == pairs.count()
    for r in matches.collect():
        same = bool(r.left_brand and r.right_brand and
                    r.left_brand.strip().lower() == r.right_brand.strip().lower())
        assert r.prediction == same
    assert matching.mismatches(matches).where("prediction = label").count() == 0
    counts = matching.brand_counts(matches).collect()
    assert [c["rank"] for c in counts] == list(range(1, len(counts) + 1)) and len(counts) <= 10


def test_csv_ingest_round_trip(spark, scratch):
    rows = [(1, "  padded title ", "tv - audio", None, "M 1", 10.5),  # made-up catalog rows
            (2, 'quote "inside", comma\nand newline', None, "brand", None, None)]
    df = spark.createDataFrame(rows, "ID long, Title string, Category string, Brand string, "
                                     "`Model No` string, Price double")
    for side in ("l", "r"):
        (df.coalesce(1).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{scratch}/{side}"))
    got = matching.read_catalog_csvs(spark, f"{scratch}/l", f"{scratch}/r", store=scratch)
    back = sorted((r.source, r.id, r.title, r.category, r.brand, r.model_no, r.price)
                  for r in got.collect())
    assert back == sorted([(s,) + r for s in ("left", "right") for r in rows])
