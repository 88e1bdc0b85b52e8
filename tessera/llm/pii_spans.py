"""Personal data: strict formats, and boosted trees over wider candidates.

E-mail addresses, IP addresses, payment cards and phone numbers in a strict format always count.
Beyond them, generous generators propose spans that may overlap: anything with an at sign, any long
run of digits with separators, spelled-out addresses, account numbers. Gradient-boosted trees judge
these by format and context. They learn from the corpus itself: a proposal that holds a strict match
is an example of personal data, any other is not; the threshold is set on held-out proposals so that
few false ones pass. The trees are then compiled into column expressions, so that every text is
searched, scored and redacted inside one scan by Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SPAN = "array<struct<start:int,end:int,hit:string>>"

# A match can only begin where a run of its first characters begins, or right after the last match.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CHUNK = 1024
BLOCK = 64
PROPOSALS = (r"[^\s@]{1,64}@[^\s@]{1,255}",
             r"(?<![\p{L}\p{N}])[0-9](?:[\x20()./-]{0,2}[0-9]){6,40}(?![\p{L}\p{N}])",
             r"[A-Za-z0-9_]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9_]{1,64} ?[\[(]dot[\])] ?[A-Za-z]{2,}",
             r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}\b")
CONTEXT = (r"(?i)\b(?:phone|tel|call|fax|mobile|card|visa|credit|account|iban|mail|contact|ssn|"
           r"address|ip)\b")
FEATURES = ("chars", "digits", "letters", "dots", "at", "plus", "luhn", "glued_before",
            "glued_after", "context")


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit of card numbers: every second digit from the right counts double."""
    back = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(back, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once and not again for every element it is used with."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chunks(text: Column) -> Column:
    """The text in pieces of ``CHUNK`` characters, found in one pass."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def _cut(chunks: Column, start: Column, length: Column) -> Column:
    """Part of a text, from its chunks: the characters before it need not be counted."""
    first = F.floor(start / CHUNK).cast("int")
    last = F.floor((start + length) / CHUNK).cast("int")
    joined = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substring(joined, start - first * CHUNK + 1, length)


def _running(numbers: Column, join: Callable[[Column, Column], Column], first: int = 0) -> Column:
    """For every number what ``join`` (a sum, or a least or greatest value) makes of ``first`` and all numbers
    up to it. Spark copies an accumulated array at every step, so this is done block by block."""
    def within(values: Column) -> Column:
        start = F.array(F.lit(first))
        return F.aggregate(values, start, lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int")),
                         lambda i: F.slice(within(F.slice(numbers, i * BLOCK + 1, BLOCK)), 2, BLOCK))
    return _let(blocks, lambda found: _let(
        within(F.transform(found, lambda block: F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(first)))),
        lambda before: F.flatten(F.transform(found, lambda block, i: _let(
            F.get(before, i), lambda so_far: F.transform(block, lambda x: join(so_far, x)))))))


def find_spans(text: Column, pattern: str) -> Column:
    """All matches from the left with their places in characters. The pieces between matches give
    the places, as Spark returns matches without them."""
    def placed(hits: Column) -> Column:
        sizes = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(hits)), hits,
                           lambda gap, hit: F.length(gap) + F.length(hit))
        ends = _let(sizes, lambda known: _running(known, lambda a, b: a + b))
        return F.zip_with(hits, ends, lambda hit, end: F.struct(
            (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("hit")))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(SPAN)
    return _let(hits, lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def strict_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind whose format and checks hold."""
    none = F.array().cast(SPAN)
    with_digits = lambda pattern: F.when(text.rlike("[0-9]"), find_spans(text, pattern)).otherwise(none)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    size = lambda x: F.length(digits_of(x["hit"]))
    return {
        "email": F.when(F.contains(text, F.lit("@")), find_spans(text, EMAIL)).otherwise(none),
        "ip": F.filter(F.when(text.rlike(r"[0-9]\.[0-9]"), find_spans(text, IP)).otherwise(none),
                       lambda x: x["hit"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        "card": F.filter(with_digits(CARD), lambda x: size(x).between(16, 19)
                         & passes_luhn(digits_of(x["hit"]))),
        "phone": F.filter(F.when(F.contains(text, F.lit("+")), find_spans(text, PHONE)).otherwise(none),
                          lambda x: size(x).between(8, 15)),
    }


def _overlaps(x: Column, y: Column) -> Column:
    return (x["start"] < y["end"]) & (y["start"] < x["end"])


def proposals(text: Column) -> Column:
    """Possible spans of any kind with the features that the trees use."""
    found = F.when(text.rlike(r"@|[0-9]|[\[(]at[\])]"), F.flatten(F.array(
        *[find_spans(text, p) for p in PROPOSALS]))).otherwise(F.array().cast(SPAN))

    def described(chunks: Column, x: Column) -> Column:
        hit, digits = x["hit"], digits_of(x["hit"])
        before = _cut(chunks, F.greatest(x["start"] - 24, F.lit(0)), F.least(x["start"], F.lit(24)))
        number = {
            "chars": F.length(hit), "digits": F.length(digits),
            "letters": F.length(F.regexp_replace(hit, "[^A-Za-z]", "")),
            "dots": F.regexp_count(hit, F.lit(r"\.")), "at": F.contains(hit, F.lit("@")),
            "plus": before.endswith("+") | hit.startswith("+"),
            "luhn": F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False),
            "glued_before": before.rlike(r"[\p{L}\p{N}]$"),
            "glued_after": _cut(chunks, x["end"], F.lit(1)).rlike(r"[\p{L}\p{N}]"),
            "context": before.rlike(CONTEXT)}
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), hit.alias("hit"),
                        *[number[f].cast("double").alias(f) for f in FEATURES])

    return _let(_chunks(text), lambda chunks: F.transform(found, lambda x: described(chunks, x)))


class SpanModel(NamedTuple):
    """``trees`` maps a proposal to its margin; proposals above ``threshold`` are personal data."""
    trees: list
    weights: list[float]
    threshold: float

    def accepts(self, x: Column) -> Column:
        margin = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            margin = margin + weight * _compiled(tree, x)
        return margin > self.threshold


def _nodes(node) -> tuple | float:
    """A fitted tree as nested ``(feature, threshold, left, right)``."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (FEATURES[split.featureIndex()], float(split.threshold()), _nodes(node.leftChild()),
            _nodes(node.rightChild()))


def _compiled(tree: tuple | float, x: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, threshold, left, right = tree
    return F.when(x[feature] <= threshold, _compiled(left, x)).otherwise(_compiled(right, x))


def fit_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: int = 5000,
              trees: int = 10, depth: int = 3, precision: float = 0.99) -> SpanModel | None:
    """Boosted trees from the proposals in about ``texts`` documents, chosen by a hash of their id.

    A quarter of the proposals is held out; the threshold is the lowest margin from which on at least
    ``precision`` of them hold a strict match. None where the sample has only one class or no such
    threshold; then only strict spans count."""
    share = texts / max(docs.count(), 1)
    text = F.col(text_col)
    chosen = docs.where((F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 20))
                         < share * (1 << 20)) & text.isNotNull())
    rows = (chosen.select(proposals(text).alias("found"),
                          F.flatten(F.array(*strict_spans(text).values())).alias("strict"))
            .select(F.explode("found").alias("x"), "strict")
            .select(*[F.col(f"x.{f}").alias(f) for f in FEATURES],
                    F.exists("strict", lambda y: _overlaps(F.col("x"), y)).cast("double").alias("label"),
                    (F.pmod(F.xxhash64("x.hit", "x.start"), F.lit(4)) == 0).alias("held")))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select(
        "features", "label", "held").persist()
    if rows.where("not held").select("label").distinct().count() < 2:
        rows.unpersist()
        return None
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(rows.where("not held"))
    margins = (model.transform(rows.where("held"))
               .select((F.floor(vector_to_array("rawPrediction")[1] * 20) / 20).alias("m"), "label")
               .groupBy("m").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
               .orderBy(F.desc("m")).collect())
    rows.unpersist()
    good = n = 0
    threshold = None
    for r in margins:
        good, n = good + r["good"], n + r["n"]
        if good >= precision * n:
            threshold = r["m"]
    if threshold is None:
        return None
    # The classifier's raw score is the weighted sum of the trees.
    return SpanModel([_nodes(t._call_java("rootNode")) for t in model.trees],
                     list(model.treeWeights), threshold)


def all_spans(text: Column, model: SpanModel | None) -> Column:
    """Strict spans by kind and place, then accepted proposals (kind ``other``) that overlap none."""
    named = lambda spans, kind, order: F.transform(spans, lambda x: F.struct(
        F.lit(order).alias("rank"), x["start"].alias("start"), x["end"].alias("end"),
        F.lit(kind).alias("kind")))
    strict = F.flatten(F.array(*[named(spans, kind, i)
                                 for i, (kind, spans) in enumerate(strict_spans(text).items())]))
    if model is None:
        return strict
    more = F.filter(proposals(text), model.accepts)
    return _let(strict, lambda known: F.concat(known, F.array_sort(F.array_distinct(named(F.filter(
        more, lambda x: ~F.exists(known, lambda y: _overlaps(x, y))), "other", 4)))))


def find_personal_data(docs: DataFrame, model: SpanModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``spans`` for every row: structs of rank, start, end (exclusive, in characters) and kind.

    Null and empty texts have no spans. Repeated rows are searched one by one."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), all_spans(text, model).alias("spans"))


def redact(docs: DataFrame, model: SpanModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with each stretch of personal data in their text replaced by the kind of
    its first span in brackets, such as ``[EMAIL]``. Texts without any stay as they are."""
    text = F.col(text_col)
    by_place = F.array_sort(F.transform(all_spans(text, model), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))


    def joined(spans: Column, chunks: Column) -> Column:
        ends = _let(F.transform(spans, lambda x: x["end"]),
                    lambda known: _running(known, lambda a, b: F.greatest(a, b)))
        pieces = lambda reach: F.zip_with(spans, F.concat(F.array(F.lit(0)), F.slice(reach, 1, F.size(reach) - 1)),
                                          lambda x, done: F.when(x["start"] >= done, F.concat(
                                              _cut(chunks, done, x["start"] - done), F.lit("["), F.upper(x["kind"]),
                                              F.lit("]"))).otherwise(""))
        return _let(ends, lambda reach: F.concat(F.array_join(pieces(reach), ""), F.substring(
            text, F.element_at(reach, -1) + 1, F.length(text))))

    clean = _let(by_place, lambda spans: F.when(F.size(spans) > 0, _let(
        _chunks(text), lambda chunks: joined(spans, chunks))).otherwise(text))
    return docs.withColumn(text_col, F.when(text.rlike(r"@|[0-9]|[\[(]at[\])]"), clean).otherwise(text))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_spans(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[number(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != "other")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
