"""Turning document bytes into text inside Spark tasks.

A converter is a picklable callable ``bytes -> str``; it runs per row inside ``mapInPandas``, so
the documents are converted in parallel and each file's bytes are read once by the scan. A
converter that raises marks that row's text null and records the error; the job goes on.
``html_to_markdown`` is the converter for HTML reports (headings as ``#`` lines, table rows as
``| cell | cell |`` lines, paragraphs as text)."""

from __future__ import annotations

from collections.abc import Callable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.session import prepare_workers

Converter = Callable[[bytes], str]


class _MarkdownParser(HTMLParser):
    BLOCKS = {"p", "div", "br", "li", "title"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out: list[str] = []
        self.line: list[str] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.heading = 0

    def _flush(self):
        text = " ".join("".join(self.line).split())
        if text:
            self.out.append(("#" * self.heading + " " if self.heading else "") + text)
        self.line = []

    def handle_starttag(self, tag, attrs):
        if tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
            self._flush()
            self.heading = int(tag[1])
        elif tag == "tr":
            self._flush()
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self.cell = []
        elif tag in self.BLOCKS:
            self._flush()

    def handle_endtag(self, tag):
        if tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
            self._flush()
            self.heading = 0
        elif tag in ("td", "th") and self.cell is not None and self.row is not None:
            self.row.append(" ".join("".join(self.cell).split()))
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.out.append("| " + " | ".join(self.row) + " |")
            self.row = None
        elif tag in self.BLOCKS:
            self._flush()

    def handle_data(self, data):
        (self.cell if self.cell is not None else self.line).append(data)

    def text(self) -> str:
        self._flush()
        if self.row:
            self.out.append("| " + " | ".join(self.row) + " |")
        return "\n\n".join(self.out)


def html_to_markdown(data: bytes) -> str:
    """UTF-8 HTML to markdown-like text; bytes that are not valid UTF-8 are rejected."""
    parser = _MarkdownParser()
    parser.feed(data.decode("utf-8"))
    parser.close()
    return parser.text()


def convert(df: DataFrame, content_col: str, converter: Converter, out: str = "markdown_text",
            error_col: str = "error") -> DataFrame:
    """Adds ``out`` (converted text) and ``error`` and drops ``content_col``."""
    prepare_workers(df.sparkSession)
    keep = [f for f in df.schema.fields if f.name != content_col]
    schema = T.StructType(keep + [T.StructField(out, T.StringType()),
                                  T.StructField(error_col, T.StringType())])

    def run(batches):
        for pdf in batches:
            texts, errors = [], []
            for data in pdf[content_col]:
                try:
                    texts.append(converter(bytes(data)) if data is not None else None)
                    errors.append(None if data is not None else "no content")
                except Exception as e:  # a rejected file gives null text
                    texts.append(None)
                    errors.append(f"{type(e).__name__}: {e}"[:500])
            pdf = pdf.drop(columns=[content_col])
            pdf[out] = pd.Series(texts, index=pdf.index, dtype=object)
            pdf[error_col] = pd.Series(errors, index=pdf.index, dtype=object)
            yield pdf
    return df.mapInPandas(run, schema)
