"""Byte-pair encoding by a tokenization automaton.

The merges are compiled, one gadget after another, into a deterministic
automaton whose states are tokens and whose arcs are labelled with the token
that may follow. The only sequence of tokens that spells a word along its arcs
is the encoding of the word, so encoding needs no merging: it walks tables.
Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm.tables import map_rows, read_table

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The same for ASCII text in lower case, which the standard library splits faster.
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")
END = "</w>"
#: Words of more bytes are walked one by one, shorter ones together.
LONG_WORD = 40
WORDS_AT_ONCE = 20_000
CACHED_WORDS = 250_000
_BITS = 17


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Automaton:
    """States, arcs and labels for one vocabulary of merges with word ends.

    An arc leaves state x with label y unless y lies in one of the blocked
    intervals of x. Labels are numbered so that what a merge blocks is one
    interval: a token is followed by the tokens that extend it to the right,
    the youngest first.
    """

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.labels = [""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for label, token in vocab.items():
            self.labels[token] = label
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for label, token in self.special.items():
            self.labels[token] = label
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + END] for c in letters])
        self._compile([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], len(self.labels))
        self._build_trie({vocab[c]: (vocab[c],) for c in letters} | {vocab[c + END]: (vocab[c + END],) for c in letters},
                         [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.forget_words()

    def forget_words(self) -> None:
        """Keep only the special tokens, which stand for themselves as numbers."""
        self.words: dict[str | int, bytes] = {i: i.to_bytes(4, "little") for i in self.special.values()}

    def _compile(self, merges: list[tuple[int, int, int]], n: int) -> None:
        size, younger, offset, reach = [1] * n, [0] * n, [0] * n, [0] * len(merges)
        for at in range(len(merges) - 1, -1, -1):
            a, b, ab = merges[at]
            offset[ab] = younger[a] + 1
            younger[a] += size[ab]
            size[a] += size[ab]
            reach[at] = younger[b] + 1
        place, free = [-1] * n, 0
        made = {ab for _, _, ab in merges}
        for token in range(n):
            if token not in made:
                place[token], free = free, free + size[token]
        blocked: list[list[int]] = [[] for _ in range(n)]
        for at, (a, b, ab) in enumerate(merges):
            place[ab] = place[a] + offset[ab]
            # The gadget: what follows the new token is what could follow its
            # right part; its parts may no longer stand side by side.
            blocked[ab] = blocked[b].copy()
            blocked[a].append(place[b] << _BITS | place[b] + reach[at])
        owner = np.repeat(np.arange(n), [len(row) for row in blocked])
        spans = np.fromiter((span for row in blocked for span in row), np.int64, len(owner))
        start, end = owner << _BITS | spans >> _BITS, owner << _BITS | spans & (1 << _BITS) - 1
        order = np.argsort(start, kind="stable")
        start, end = start[order], np.maximum.accumulate(end[order])
        first = np.append(True, start[1:] > end[:-1])
        self.place = np.array(place)
        self.block_start = start[first]
        self.block_end = end[np.append(np.flatnonzero(first)[1:] - 1, len(end) - 1)] if len(end) else end

    def _build_trie(self, spelled: dict[int, tuple[int, ...]], merges: list[tuple[int, int, int]]) -> None:
        for a, b, ab in merges:
            spelled[ab] = spelled[a] + spelled[b]
        steps: dict[int, int] = {}
        tokens = [-1]
        width = len(self.labels)
        for token, symbols in spelled.items():
            node = 0
            for symbol in symbols:
                key = node * width + symbol
                node = steps.get(key, 0)
                if not node:
                    node = steps[key] = len(tokens)
                    tokens.append(-1)
            tokens[node] = token
        self.width, self.depth = width, max(map(len, spelled.values()))
        self.steps, self.node_token = steps, np.array(tokens)
        self.step_keys = np.array(sorted(steps))
        self.step_nodes = np.array([steps[k] for k in self.step_keys.tolist()])
        self.first_nodes = np.array([steps.get(symbol, 0) for symbol in range(width)])

    def follows(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether each state ``before`` has an arc with label ``after``."""
        arc = before << _BITS | self.place[after]
        at = np.searchsorted(self.block_start, arc, side="right") - 1
        return (at < 0) | (self.block_end[at] <= arc)

    def _walk_together(self, words: list[bytes]) -> list[bytes]:
        words_by_length = sorted(range(len(words)), key=lambda i: -len(words[i]))
        length = np.array([len(words[i]) for i in words_by_length])
        longest, n = int(length[0]), len(words)
        inside = np.arange(longest) < length[:, None]
        symbols = np.zeros((n, longest), np.int64)
        symbols[inside] = self.inner[np.frombuffer(b"".join(words[i] for i in words_by_length), np.uint8)]
        ends = np.frombuffer(b"".join(words[i][-1:] for i in words_by_length), np.uint8)
        symbols[np.arange(n), length - 1] = self.final[ends]
        alive = [int(np.searchsorted(-length, -k)) for k in range(longest + 1)]  # words of more than k bytes
        state = np.full((n, longest + 1), -1)
        begin = np.zeros((n, longest + 1), np.int64)
        for first in range(longest):
            rows = np.arange(alive[first])
            node = self.first_nodes[symbols[rows, first]]
            for last in range(first, min(longest, first + self.depth)):
                if last > first:
                    going = int(np.searchsorted(rows, alive[last]))
                    rows = rows[:going]
                    key = node[:going] * self.width + symbols[rows, last]
                    at = np.minimum(np.searchsorted(self.step_keys, key), len(self.step_keys) - 1)
                    keep = np.flatnonzero(self.step_keys[at] == key)
                    rows, node = rows[keep], self.step_nodes[at[keep]]
                if not len(rows):
                    break
                token = self.node_token[node]
                good = token >= 0
                if first:
                    good[good] = self.follows(state[rows[good], first], token[good])
                state[rows[good], last + 1] = token[good]
                begin[rows[good], last + 1] = first
        on_path = np.zeros((n, longest + 1), bool)
        rows, at = np.arange(n), length.copy()
        while len(rows):
            on_path[rows, at] = True
            at = begin[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        ids = state[on_path].astype("<u4").tobytes()
        bounds = np.concatenate([[0], np.cumsum(on_path.sum(1))]) * 4
        found = [b""] * n
        for i, start, end in zip(words_by_length, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            found[i] = ids[start:end]
        return found

    def _walk(self, word: bytes) -> bytes:
        symbols = self.inner[np.frombuffer(word, np.uint8)].tolist()
        symbols[-1] = int(self.final[word[-1]])
        if not hasattr(self, "_lists"):
            self._lists = self.block_start.tolist(), self.block_end.tolist(), self.place.tolist(), self.node_token.tolist()
        block_start, block_end, place, node_token = self._lists
        state, begin = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for first in range(len(word)):
            node = 0
            for last in range(first, min(len(word), first + self.depth)):
                node = self.steps.get(node * self.width + symbols[last], 0)
                if not node:
                    break
                token = node_token[node]
                if token < 0:
                    continue
                if first:
                    arc = state[first] << _BITS | place[token]
                    at = bisect_right(block_start, arc) - 1
                    if at >= 0 and block_end[at] > arc:
                        continue
                state[last + 1], begin[last + 1] = token, first
        ids, at = [], len(word)
        while at:
            ids.append(state[at])
            at = begin[at]
        return np.array(ids[::-1], "<u4").tobytes()

    def encode_words(self, words: list[str]) -> None:
        """Put the encodings of words that aren't known yet into ``self.words``."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at:at + WORDS_AT_ONCE]
            coded = [w.encode() for w in part]
            short = [i for i, w in enumerate(coded) if len(w) <= LONG_WORD]
            if short:
                for i, ids in zip(short, self._walk_together([coded[i] for i in short]), strict=True):
                    self.words[part[i]] = ids
            for i, w in enumerate(coded):
                if len(w) > LONG_WORD:
                    self.words[part[i]] = self._walk(w)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers; NULL counts as empty."""
        pieces: list[list[str | int]] = []
        for text in texts:
            text, at, found = text or "", 0, []
            for mark in self.special_pattern.finditer(text) if "<|" in text else ():
                found += split_words(text[at:mark.start()])
                found.append(self.special[mark[0]])
                at = mark.end()
            pieces.append(found + split_words(text[at:]) if at else split_words(text))
        if len(self.words) > CACHED_WORDS:
            self.forget_words()
        self.encode_words(list(set().union(*pieces).difference(self.words)))
        return [b"".join(map(self.words.__getitem__, words)) for words in pieces]

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs, set apart by spaces."""
        labels = self.labels
        return " ".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()])


def split_words(text: str) -> list[str]:
    """Normalise a text to composed lower case and split it into words, digits and runs of symbols."""
    if text.isascii():
        return ASCII_SPLIT.findall(text.lower())
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no special case for a final sigma
    return SPLIT.findall(text.lower())


@lru_cache(maxsize=2)
def load_automaton(tokenizer: bytes) -> Automaton:
    """Compile once in each Python process."""
    return Automaton(tokenizer)


def read_tokenizer(path: str | None = None) -> bytes:
    """Content of a tokenizer file; by default the word-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: bytes, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Each document's id and its ``token_ids``; NULL and empty texts have none.

    Every row is encoded on its own, so repeated rows and NULL ids give a row each.
    """
    def encode(ids: list, texts: list) -> list[list]:
        return [ids, [np.frombuffer(x, "<u4").astype(np.int32) for x in load_automaton(tokenizer).encode(texts)]]

    return map_rows(docs.select(F.col(id_column), F.col(text_column)), encode,
                    f"`{id_column}` {dict(docs.dtypes)[id_column]}, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: bytes, id_column: str = "doc_id") -> DataFrame:
    """Each row's id and the ``text`` that its ``token_ids`` stand for; NULL ids give an empty text."""
    def decode(ids: list, tokens: list) -> list[list]:
        automaton = load_automaton(tokenizer)
        return [ids, [automaton.decode(np.array(t or [], "<u4").tobytes()) for t in tokens]]

    return map_rows(encoded.select(F.col(id_column), F.col("token_ids")), decode,
                    f"`{id_column}` {dict(encoded.dtypes)[id_column]}, text string")


def encode_and_decode(docs: DataFrame, tokenizer: bytes, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Each document's id, its ``token_ids`` and the ``decoded`` text that they stand for."""
    def code(ids: list, texts: list) -> list[list]:
        automaton = load_automaton(tokenizer)
        coded = automaton.encode(texts)
        return [ids, [np.frombuffer(x, "<u4").astype(np.int32) for x in coded], [automaton.decode(x) for x in coded]]

    return map_rows(docs.select(F.col(id_column), F.col(text_column)), code,
                    f"`{id_column}` {dict(docs.dtypes)[id_column]}, token_ids array<int>, decoded string")


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded text."""
    tokenizer = read_tokenizer(tokenizer_path)

    def digest(ids: list, texts: list) -> list[list]:
        automaton = load_automaton(tokenizer)
        coded = automaton.encode(texts)
        return [ids, [len(x) // 4 for x in coded], [hashlib.sha256(x).hexdigest() for x in coded],
                [hashlib.sha256(automaton.decode(x).encode()).hexdigest() for x in coded]]

    return map_rows(read_table(spark, folder, "documents").select("doc_id", "text"), digest,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
