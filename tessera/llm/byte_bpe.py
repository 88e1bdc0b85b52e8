"""Byte-level BPE: encoding with a lazily built transducer, and streaming decoding.

Byte-pair merges give every prefix of a word exactly one last token: the one that merging leaves
beside the token before it. The transducer reads a word byte by byte and keeps, for each position
from which a longer token could still begin, the tokens up to there; whatever all of these share is
settled and is emitted, so it looks ahead no further than the longest token. Each distinct
situation becomes a state, and each step between states is worked out once and then looked up.

Ranks are broadcast (about a megabyte); texts are encoded whole, in one pass without a shuffle."""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import prepare_workers
from tessera.sources.tables import read_table

# The split pattern of the rank files: texts are cut into these pieces, which are merged separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_NEVER = 1 << 60


class MergeTransducer:
    """Encodes words; states and steps are made on first use and dropped beyond ``max_steps``."""

    def __init__(self, ranks: dict[bytes, int], max_steps: int = 300_000):
        self.ranks, self.max_steps = ranks, max_steps
        self.tokens = {rank: token for token, rank in ranks.items()}
        # All beginnings of tokens, numbered: what a byte makes of one, its token, if it can grow.
        self.longer, self.token_of, self.grows = {}, [None], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.grows[node] = True
                after = self.longer.get(node << 8 | byte)
                if after is None:
                    after = self.longer[node << 8 | byte] = len(self.token_of)
                    self.token_of.append(None)
                    self.grows.append(False)
                node = after
            self.token_of[node] = rank
        self.merged_alone = lru_cache(None)(self._merged_alone)
        self.edges = lru_cache(None)(self._edges)
        self._reset()

    def _reset(self) -> None:
        # A state lists, for each open position, the beginning of a token read since it, the token
        # before it and the tokens up to it that are not emitted yet.
        start = ((0, None, ()),)
        self.states, self.numbers, self.steps, self.apart = [start], {start: 0}, {}, {}

    def _merged_alone(self, token: bytes) -> list[bytes]:
        """The last two parts that merging leaves of a token's bytes before it joins them."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, _NEVER), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edges(self, token: bytes, side: int) -> tuple[tuple[bytes, int], ...]:
        """The growing parts at one end of a token (0 first, -1 last), from a byte to all of it, each
        with the rank of the merge that ends it."""
        parts = self.merged_alone(token)
        if len(parts) < 2:
            return ((token, _NEVER),)
        *inner, (part, _) = self.edges(parts[side], side)
        return (*inner, (part, self.ranks[token]), (token, _NEVER))

    def _stays_apart(self, left: int | None, right: int) -> bool:
        """Whether no merge crosses from one token into the next while their bytes are merged."""
        after = self.tokens[right]
        if len(self.merged_alone(after)) > 2:
            return False  # merging never makes this token
        if left is None:
            return True
        ends, begins = self.edges(self.tokens[left], -1), self.edges(after, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            across = self.ranks.get(a + b, _NEVER)
            if across < a_until and across <= b_until and across != _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _ending(self, state: int, byte: int) -> tuple[int, ...]:
        """All tokens up to and with ``byte`` that are not emitted yet; the last one ends there."""
        for node, last, pending in self.states[state]:
            node = self.longer.get(node << 8 | byte)
            if node and (token := self.token_of[node]) is not None:
                good = self.apart.get((last, token))
                if good is None:
                    good = self.apart[last, token] = self._stays_apart(last, token)
                if good:
                    return (*pending, token)
        raise ValueError("the ranks are not those of a byte-pair vocabulary")

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after ``byte`` and the tokens settled by it."""
        ended, longer, grows = self._ending(state, byte), self.longer, self.grows
        after, settled = [], len(ended)
        for node, last, pending in self.states[state]:
            node = longer.get(node << 8 | byte)
            if node and grows[node]:
                after.append((node, last, pending))
                while pending[:settled] != ended[:settled]:
                    settled -= 1
        after.append((0, ended[-1], ended))
        if settled:
            after = [(node, last, pending[settled:]) for node, last, pending in after]
        after = tuple(after)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number, ended[:settled]

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of a word of at least one byte. Its last byte needs no state after it."""
        if len(self.steps) > self.max_steps:
            self._reset()
        state, out, steps = 0, [], self.steps
        for byte in word[:-1]:
            step = steps.get(state << 8 | byte)
            if step is None:
                step = steps[state << 8 | byte] = self._step(state, byte)
            state, settled = step
            if settled:
                out += settled
        out += self._ending(state, word[-1])
        return out


class Encoder(dict):
    """Encodes whole texts. As a dictionary it holds the packed ids of pieces met lately. At
    ``most_pieces`` they become the older half, which takes the place of the one before it; a piece
    that is met again comes back from there, so frequent ones stay."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 most_pieces: int = 150_000):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.transducer, self.most_pieces = MergeTransducer(ranks), most_pieces
        self.pieces = regex.compile(pattern)

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.transducer.encode_word(piece.encode())).tobytes()
        if len(self) >= self.most_pieces:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces.findall(text))), np.int32)


def decode_stream(chunks: Iterable[Iterable[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of ids, chunk by chunk. A character whose bytes lie in several tokens or
    chunks comes with its last byte; bytes that are no UTF-8 become replacement characters."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield machine.decode(b"".join(map(tokens.__getitem__, ids)))
    yield machine.decode(b"", True)


_latest: list = [None, None]


def _encoder(ranks: dict[bytes, int]) -> Encoder:
    """The encoder of these ranks, kept for the later tasks of a Python worker."""
    if _latest[0] is not ranks:
        _latest[:] = ranks, Encoder(ranks)
    return _latest[1]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``ids`` (array of int) for the whole text of every row; null and empty texts have none."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encoder = _encoder(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                ids = [encoder.encode(t.as_py() or "") for t in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids",
               out_col: str = "decoded") -> DataFrame:
    """Adds the text of each row's ids as ``out_col``; null ids give an empty text. An existing
    column of that name is replaced."""
    prepare_workers(encoded.sparkSession)
    encoded = encoded.drop(out_col)
    shared = encoded.sparkSession.sparkContext.broadcast({r: t for t, r in ranks.items()})

    def run(batches):
        tokens = shared.value
        for batch in batches:
            column, texts = batch.column(ids_col), []
            for row in column:
                ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, int)
                chunks = (ids[i:i + 65_536].tolist() for i in range(0, len(ids), 65_536))
                texts.append("".join(decode_stream(chunks, tokens)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, out_col])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields]
    return encoded.mapInArrow(run, ", ".join([*fields, f"`{out_col}` string"]))


def default_ranks() -> dict[bytes, int]:
    """The vocabulary named by the environment variable ``TOKENIZER_DIR``."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """A round trip of every whole text that keeps only digests: ``n_tokens``, ``ids_sha256`` of the
    decimal ids joined by blanks, and ``decoded_sha256`` of the text decoded from them. Null and
    empty texts have no tokens; repeated rows give repeated rows. Encoding, decoding and hashing
    share one Python step, so neither ids nor decoded texts travel back to Spark."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digests(encoder: Encoder, text: str | None) -> tuple[int, str, str]:
        ids = encoder.encode(text or "")
        written, decoded = hashlib.sha256(), hashlib.sha256()
        chunks = [ids[i:i + 65_536] for i in range(0, len(ids), 65_536)]
        for i, chunk in enumerate(chunks):
            written.update((" " * (i > 0) + " ".join(map(str, chunk.tolist()))).encode())
        for part in decode_stream((chunk.tolist() for chunk in chunks), encoder.transducer.tokens):
            decoded.update(part.encode())
        return len(ids), written.hexdigest(), decoded.hexdigest()

    def run(batches):
        encoder = _encoder(shared.value)
        for batch in batches:
            found = [digests(encoder, text.as_py()) for text in batch.column("text")]
            n, written, decoded = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(written, pa.string()),
                 pa.array(decoded, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_col))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them, for every document."""
    return token_digests(read_table(spark, data_dir, "documents"), default_ranks())
