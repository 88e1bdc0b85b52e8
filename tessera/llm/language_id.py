"""Language identification by word-first backoff.

A word seen in training scores each language by its log frequency there; an unseen word is scored
by the longest known character n-gram at each of its positions, down to single characters. The
model is fitted on a bounded sample of labelled texts and has a bounded size, so it is broadcast;
every text is then scored whole, in one pass without a shuffle."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import prepare_workers, small_batches
from tessera.llm.holdout import is_held_out
from tessera.sources.tables import read_table

_WORD = re.compile(r"[^\W\d_]+")
_NO_LETTER = re.compile(r"[\W\d_]")
LONGEST = 4
UNKNOWN = "und"
_PIECE = 1 << 18


def _words_in_pieces(text: str) -> Iterator[list[str]]:
    """The words of a text, about ``_PIECE`` characters at a time; pieces end between words."""
    at = 0
    while at < len(text):
        gap = _NO_LETTER.search(text, at + _PIECE)
        end = gap.start() if gap else len(text)
        yield _WORD.findall(text, at, end)
        at = end


def _grams(word: str, size: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def _count_terms(batches):
    """Counts of words (``kind`` 0) and of n-grams (``kind`` their length), batch by batch."""
    for pdf in batches:
        for lang, texts in pdf.groupby("lang")["text"]:
            words = Counter()
            for text in texts:
                words.update(_WORD.findall(text.lower()))
            counts = Counter({(0, w): n for w, n in words.items()})
            for w, n in words.items():
                for size in range(1, LONGEST + 1):
                    for g in _grams(w, size):
                        counts[size, g] += n
            yield pd.DataFrame([(lang, k, t, n) for (k, t), n in counts.items()],
                               columns=["lang", "kind", "term", "n"])


class BackoffModel:
    """Per-language log frequencies of words and n-grams; scores words on demand.

    ``words`` and ``grams`` give the row of each known term in ``logs``. Scores of words met so far
    are kept, for up to ``cached_words`` of them."""

    def __init__(self, langs: list[str], words: dict[str, int], grams: dict[str, int],
                 logs: np.ndarray, cached_words: int = 300_000):
        self.langs, self.words, self.grams, self.logs = langs, words, grams, logs
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((cached_words, len(langs)), np.float32)

    def _gram_rows(self, word: str) -> list[int]:
        """The longest known n-gram at each position of an unseen word."""
        known, padded, found = self.grams, f" {word} ", []
        for i in range(len(padded) - 1):
            for size in range(LONGEST, 0, -1):
                row = known.get(padded[i:i + size])
                if row is not None:
                    found.append(row)
                    break
        return found

    def _learn(self, new: list[str]) -> None:
        """Scores of words not met before: their own row of ``logs``, or the mean of their n-grams'."""
        terms, starts = [], []
        for w in new:
            starts.append(len(terms))
            row = self.words.get(w)
            terms += [row] if row is not None else self._gram_rows(w) or [0]
        at = len(self.rows)
        sums = np.add.reduceat(self.logs[terms], starts, axis=0)
        self.scores[at:at + len(new)] = sums / np.diff([*starts, len(terms)])[:, None]
        self.rows.update(zip(new, range(at, at + len(new)), strict=True))

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its posterior; ``und`` and 0 for a text without letters."""
        if not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.langs))
        for part in _words_in_pieces(text.lower()):
            new = [w for w in dict.fromkeys(part) if w not in self.rows]
            if len(self.rows) + len(new) > len(self.scores):
                self.rows.clear()
                new = list(dict.fromkeys(part))
            if new:
                self._learn(new)
            ids = np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))
            total += self.scores[ids].sum(0, dtype=np.float64)
        best = int(np.argmax(total))
        return self.langs[best], float(1 / np.exp(total - total[best]).sum())


def fit_languages(labelled: DataFrame, texts_per_language: int = 500, max_terms: int = 50_000,
                  text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id") -> BackoffModel | None:
    """A model from rows with a text and a language.

    About ``texts_per_language`` texts of each language, chosen by a hash of their id, are counted,
    and the ``max_terms`` most frequent words and n-grams of each length are kept. None without any
    labelled text."""
    prepare_workers(labelled.sparkSession)
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col(lang_col) == lang, min(1.0, texts_per_language / n)).otherwise(share)
    chosen = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 20)) < share * (1 << 20)
    counts = (rows.where(chosen | (share >= 1))
              .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInPandas(_count_terms, "lang string, kind int, term string, n long")
              .groupBy("kind", "term", "lang").agg(F.sum("n").alias("n"))
              .groupBy("kind", "term").agg(F.sum("n").alias("total"),
                                           F.map_from_entries(F.collect_list(F.struct("lang", "n")))
                                           .alias("by_lang")))
    langs, known, grams, logs = sorted(sizes), {}, {}, [np.full((1, len(sizes)), -20.0)]
    top = counts.where("total > 1").persist()
    for kind in range(LONGEST + 1):
        kept = (top.where(F.col("kind") == kind).orderBy(F.desc("total"), "term").limit(max_terms)
                .select("term", *[F.coalesce(F.col("by_lang").getItem(x), F.lit(0)).alias(f"n{i}")
                                  for i, x in enumerate(langs)]).toPandas())
        n, first = kept.iloc[:, 1:].to_numpy(np.float64), sum(map(len, logs))
        (grams if kind else known).update(zip(kept["term"], range(first, first + len(n)),
                                              strict=True))
        logs.append(np.log((n + 0.5) / (n.sum(0) + 0.5 * len(n) + 1)))
    top.unpersist()
    return BackoffModel(langs, known, grams, np.concatenate(logs).astype(np.float32))


def _model_loader(spark: SparkSession, model: BackoffModel | None):
    """A function for tasks that returns the model, sent to each executor once."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(
        None if model is None else (model.langs, model.words, model.grams, model.logs))
    return lambda: None if shared.value is None else BackoffModel(*shared.value)


def identify_languages(docs: DataFrame, model: BackoffModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (posterior of the language, 0 to 1) for every row.

    Null and empty texts, texts without a letter and all texts without a model get ``und`` and 0."""
    load = _model_loader(docs.sparkSession, model)

    def run(batches):
        model = load()
        for pdf in batches:
            found = [model.predict(t) if model and t else (UNKNOWN, 0.0) for t in pdf["text"]]
            yield pd.DataFrame({"id": pdf["id"], "lang_pred": [x for x, _ in found],
                                "score": [x for _, x in found]})

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def keep_identified(docs: DataFrame, model: BackoffModel | None, text_col: str = "text",
                    least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in a known language with at least
    ``least_score``. Rows are dropped where they are read. Without a model all rows stay."""
    load = _model_loader(docs.sparkSession, model)

    def run(batches):
        model = load()
        for batch in small_batches(batches):
            texts = (t.as_py() for t in batch.column(text_col))    # one at a time in memory
            scores = [model.predict(t)[1] if t else 0.0 for t in texts]
            yield batch.filter(pa.array([s >= least_score for s in scores], pa.bool_()))

    return docs if model is None else docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~is_held_out("doc_id")))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
