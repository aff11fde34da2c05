"""Count the tokens of each section of a document while encoding the document once.

Encoding sections one by one gives other tokens than encoding the whole text,
because merges cross the borders. Here the whole text is encoded, the tokens'
places are kept, and an interval join counts them for each section.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm.tables import map_rows, read_table

#: How a byte-level vocabulary splits text before it merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "share", "touch")


@lru_cache(maxsize=2)
def load_encoder(ranks: bytes):
    """The encoder of a rank file's content, and the length in bytes of each token."""
    import tiktoken

    merges = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    lengths[list(merges.values())] = [len(word) for word in merges]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), lengths


def count_between(start: np.ndarray, end: np.ndarray, tokens: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section [start, end), where token i covers [tokens[i], tokens[i + 1]).

    Sections may overlap, nest or leave gaps. A token that crosses a border
    counts where it starts ("start"), in each section by the share of its
    bytes that lie there ("share"), or in every section it touches ("touch").
    """
    if rule == "start":
        return (np.searchsorted(tokens[:-1], end) - np.searchsorted(tokens[:-1], start)).astype(float)
    if rule == "share":
        places = np.arange(len(tokens), dtype=float)
        return np.interp(end, tokens, places) - np.interp(start, tokens, places)
    if rule == "touch":
        met = np.searchsorted(tokens[:-1], end) - np.searchsorted(tokens[1:], start, side="right")
        return np.where(end > start, met, 0).astype(float)
    raise ValueError(f"rule must be one of {RULES}, not {rule!r}")


def attribute_tokens(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
                     sections: Column | None = None, rule: str = "start") -> DataFrame:
    """One row for each section of each document: its place and its number of tokens.

    ``ranks`` is the content of a rank file. ``sections`` is an array of
    (start, end) in code points; without it each line, with its line break,
    is a section, so that the counts of a document add up to its tokens. A
    NULL or empty text is one empty section. Repeated rows and NULL ids give
    rows of their own; a NULL or empty ``sections`` gives none.
    """
    count_between(*np.zeros((3, 1), int), rule)  # an unknown rule fails here, not on an executor
    keep = dict(docs.dtypes)[id_column]
    given = sections is not None
    source = docs.select(F.col(id_column), F.struct(
        F.col(text_column).alias("text"), *([sections.alias("sections")] if given else [])).alias("doc"))

    def count(ids: list, rows: list) -> list[list]:
        encoder, lengths = load_encoder(ranks)
        parts: list[list] = [[] for _ in range(6)]
        for doc_id, row in zip(ids, rows, strict=True):
            text = row["text"] or ""
            tokens = np.concatenate([[0], np.cumsum(lengths[np.array(encoder.encode_ordinary(text), np.int64)])])
            data = np.frombuffer(text.encode(), np.uint8)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            if given:
                spans = np.array([(s["start"], s["end"]) for s in row["sections"] or []], np.int64).reshape(-1, 2)
                start, end = spans[:, 0], spans[:, 1]
                borders = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                first, last = (borders[np.clip(x, 0, len(borders) - 1)] for x in (start, end))
            else:
                breaks = np.flatnonzero(data == 10) + 1
                first, last = np.append(0, breaks), np.append(breaks, len(data))
                if len(breaks) and breaks[-1] == len(data):
                    first, last = first[:-1], last[:-1]
                start, end = chars[first], chars[last]
            found = count_between(first, last, tokens, rule)
            for column, values in zip(parts, ([doc_id] * len(found), range(len(found)), start.tolist(), end.tolist(),
                                              found.tolist(), [len(tokens) - 1] * len(found)), strict=True):
                column.extend(values)
        return parts

    return map_rows(source, count, f"`{id_column}` {keep}, section int, start int, end int, "
                                   "n_tokens double, document_tokens long")


def join_fields(*columns: str, separator: str = "\n") -> tuple[Column, Column]:
    """Text of several fields in one, and the (start, end) of each field in it; NULL counts as empty."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    spans, at = [], F.lit(0)
    for text in texts:
        spans.append(F.struct(at.alias("start"), (at + F.length(text)).alias("end")))
        at = at + F.length(text) + len(separator)
    return F.concat_ws(separator, *texts), F.array(*spans)


def document_line_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every line of every document; a token that crosses a line break counts where it starts."""
    import os

    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    counted = attribute_tokens(read_table(spark, folder, "documents"), ranks)
    return counted.withColumn("n_tokens", F.col("n_tokens").cast("long"))
