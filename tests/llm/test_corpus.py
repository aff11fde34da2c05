"""The corpus operators against brute force, on small and odd rows. All texts and secrets here are made up for the tests."""

import base64
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pickstar.llm import (
    bpe,
    decontamination,
    likelihood,
    near_duplicates,
    neighbours,
    quality,
    repeated_passages,
    secrets,
    token_counts,
    toxicity,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Names that the operators use inside; they must not get in the way.
SCHEMA = ("doc_id long, text string, lang string, id int, version int, run int, bucket int, cells int, u int, "
          "words int, item int, score int, learn int")


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "són", "ba", "ne"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def rows():
    rng = random.Random(3)
    texts = [prose(rng, n) for n in (30, 80, 200, 3, 5, 9)]
    base = prose(rng, 120).split()
    for _ in range(25):  # near copies of one text, more than are paired directly
        words = list(base)
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "zz"
        texts.append(" ".join(words))
    shared = prose(rng, 60)
    texts += [f"{prose(rng, 40)} {shared} {prose(rng, 40)}" for _ in range(6)]
    texts += ["x" * 70_000, prose(rng, 9000), "Ab\tC  d\nE f", "", None, " \n", texts[0], texts[0].upper()]
    found = list(enumerate(texts))
    return found + [found[1], found[1], (None, "one two three four five six"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en") + (0,) * 10 for i, t in rows()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def test_near_duplicates(docs, none):
    sets = {}
    for i, t in rows():
        w = words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sorted(x for x in sets if x is not None):
        for j in range(i):
            both, any_ = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if any_ and 100 * both >= 80 * any_:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    want = Counter((i, None if i is None and t is None else len(sets[i]), root[i]) for i, t in rows() if i is not None)
    assert Counter(tuple(r) for r in found if r.doc_id is not None) == want
    assert sorted(r.n_shingles for r in found if r.doc_id is None) == [0, 2]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeated_passages(docs, none):
    seen, want = set(), {}
    for i, t in sorted(((i, t) for i, t in set(rows()) if i is not None), key=lambda x: x[0]):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            gone[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        want[i] = (len(data), np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = repeated_passages.remove_repeats(docs).collect()
    assert len(found) == len(rows())
    assert all((r.n_bytes, bytes(r.kept)) == want[r.doc_id] for r in found if r.doc_id is not None)
    assert repeated_passages.remove_repeats(none).count() == 0


def test_merge_of_front_coded_runs():
    rng = np.random.default_rng(1)
    runs = [np.sort(rng.integers(0, 3, (n, 6), np.uint8).view("S6").ravel()).view(np.uint8).reshape(-1, 6) for n in (7, 1, 30)]
    order, shared = repeated_passages.merge_runs([repeated_passages.front_code(r) for r in runs], 6)
    merged = np.concatenate(runs)[order]
    assert [bytes(x) for x in merged] == sorted(bytes(x) for r in runs for x in r)
    assert shared[1:].tolist() == [next((k for k in range(6) if a[k] != b[k]), 6) for a, b in zip(merged, merged[1:])]


def test_likelihood(docs, none):
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        vocabulary = file.read()
    train = Counter(w for i, t in rows() if i is not None and i % 3 for w in [*words(t), None])
    n, v = sum(train.values()), len(train)
    got = likelihood.text_likelihood(docs, vocabulary, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows())
    texts = dict(rows())
    for r in got:
        if r.doc_id is not None:
            w = [*words(texts[r.doc_id]), None]
            base = sum(math.log10((train[x] + 1) / (n + v + 1)) for x in w)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(train[x] > 0 for x in w), n)
            assert r.base_score == pytest.approx(base) and r.score < 0
    assert likelihood.text_likelihood(none, vocabulary, F.lit(True)).count() == 0
    assert {r.n_known for r in likelihood.text_likelihood(docs, vocabulary, F.lit(False)).collect()} == {0}


def test_likelihood_ignores_how_rows_are_stored(docs):
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        vocabulary = file.read()

    def scores(parts):
        scored = likelihood.text_likelihood(docs.repartition(parts), vocabulary, F.col("doc_id") % 3 != 0)
        return sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.score) for r in scored.collect())

    one, many = scores(1), scores(20)
    assert [r[:3] for r in one] == [r[:3] for r in many]
    assert [r[3] for r in one] == pytest.approx([r[3] for r in many], rel=1e-4)


def test_likelihood_in_bounded_tables():
    texts = ["x" * 3_000_000, None, "", "y" * 20_000_000, "z"] + ["w" * 1_000_000] * 9
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(x, pa.string())}) for x in (texts, [])]
    tables = list(likelihood._bounded_tables(iter(batches)))
    assert pa.concat_tables(tables)["text"].to_pylist() == texts
    assert all(t.nbytes < likelihood.TEXT_AT_ONCE + 1000 or max(len(x or "") for x in t["text"].to_pylist()) == 20_000_000 for t in tables)


def test_likelihood_spreads_documents(docs, monkeypatch):
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        vocabulary = file.read()
    sent, exchange = [], likelihood.exchange
    monkeypatch.setattr(likelihood, "exchange", lambda runs, *more: sent.append(runs) or exchange(runs, *more))
    likelihood.text_likelihood(docs, vocabulary, F.lit(True))
    assert sent[-2].where("bucket < 0").select("bucket").distinct().count() == docs.rdd.getNumPartitions() == 3


def test_lattice_sums_all_segmentations():
    lattice = likelihood.Lattice([("▁a", -1.0), ("▁ab", -2.0), ("b", -3.0), ("c", -4.0), ("bc", -5.0)])
    data, zero = np.frombuffer(b"abc", np.uint8), np.zeros(1, int)
    weight = np.exp(lattice.weight[0])

    def share(*path):
        node = 0
        for symbol in path:
            node = lattice.next[node, lattice.column[symbol]]
        return weight[node]

    s, a, b, c = likelihood.START, *b"abc"
    ways = [(s, a), (b,), (c,)], [(s, a), (b, c)], [(s, a, b), (c,)], [(s,), (a,), (b,), (c,)], [(s,), (a,), (b, c)]
    want = sum(math.prod(share(*part) for part in way) for way in ways)
    assert np.exp(lattice.score(data, zero, np.array([3]), zero)) == pytest.approx([want])
    assert np.exp(lattice._alone(b"abc", 0)) == pytest.approx(want)


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 8)))]
    vectors += [(300 + i, vectors[5][1]) for i in range(40)]  # one vector, many times
    odd = [(900, None), (910, [0.0] * 8), (920, [float("nan")] * 8), (930, [None] * 8), (None, vectors[0][1]), (940, [1.0, 2.0]), (950, [])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in [*vectors, vectors[3], *odd]], "vec_id long, embedding array<double>, owner int")
    got = neighbours.nearest(frame, F.col("vec_id") % 10 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    table, hits = dict(vectors), 0
    assert set(found) == {i for i in table if i % 10 == 0}
    for q, near in found.items():
        want = sorted((math.dist(table[q], v), i) for i, v in vectors if i != q)[:10]
        assert near == sorted(near) and all(s == pytest.approx(math.dist(table[q], table[i])) for s, i in near)
        hits += len({i for _, i in near} & {i for _, i in want})
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_lone_vectors(spark):
    rng = np.random.default_rng(6)
    far = rng.normal(size=(20, 8)) * 30
    vectors = [*enumerate([*far, *rng.normal(size=(300, 8))]), *enumerate(rng.normal(size=(8, 4)) ** 5, 1000)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(frame, (F.col("vec_id") < 20) | (F.col("vec_id") >= 1000)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert {q: len(near) for q, near in found.items()} == {**dict.fromkeys(range(20), 10), **dict.fromkeys(range(1000, 1008), 7)}
    table = dict(vectors)
    for q in range(1000, 1008):
        assert found[q] == sorted(set(range(1000, 1008)) - {q}, key=lambda i: math.dist(table[q], table[i]))


def test_leaks(spark, docs, none):
    rng = random.Random(8)
    items = [prose(rng, 40) for _ in range(5)]
    edited = items[1].split()
    edited[7], edited[20:22], edited[30:30] = "new", [], ["more", "words"]
    texts = [f"{prose(rng, 90)} {items[0].upper()}. {prose(rng, 50)}", " ".join([prose(rng, 60), *edited, prose(rng, 9)]), prose(rng, 400)]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, "a b")], "item_id long, text string")
    found = decontamination.find_leaks(docs.select("doc_id", "text").unionAll(more), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000, 0), (1001, 1)}
    assert decontamination.find_leaks(none, benchmark).count() == decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_with_many_edits(spark):
    rng = random.Random(9)
    item = [f"w{k}" for k in range(40)]
    edited = [f"new{k}" if k % 5 == 4 else w for k, w in enumerate(item)]  # 16 of 38 seeds stay
    spread = [x for k, w in enumerate(item) for x in ([w, f"more{k}"] if k % 2 and k < 36 else [w])]  # all seeds at the end
    texts = [" ".join([prose(rng, 50), *part, prose(rng, 50)]) for part in (edited, spread, item, item, item[:22], item[:18])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.found for r in decontamination.find_leaks(docs, benchmark).collect()}
    # The last replaced word ends the copy, so seven replaced words lie inside.
    assert found == pytest.approx({0: (32 - 3.5) / 40, 1: (40 - 9) / 40, 2: 1, 3: 1, 4: 22 / 40})


def test_secrets(spark, docs):
    part = lambda x: base64.urlsafe_b64encode(x).rstrip(b"=").decode()
    token = f'{part(json.dumps({"alg": "none", "typ": "x"}).encode())}.{part(b"made up")}.{part(b"signature")}'
    number = b"\x02\x04\x01\x02\x03\x04"
    key = base64.b64encode(b"\x30\x33\x02\x01\x00" + number * 8).decode()  # nested lengths of a key, but no real key
    text = f"é API_KEY = 'abcdefgh1' {token} {key} {'0f' * 16} AKIA{'Q' * 12}"
    spans = secrets.find_secrets(text)
    assert {k: text[s:e] for s, e, k in spans} == {"assign": "API_KEY = 'abcdefgh1", "signed_token": token, "private_key": key,
                                                   "hex": "0f" * 16, "access": "AKIA" + "Q" * 12}
    assert secrets.find_secrets("password: short " + key[:-8]) == []
    assert secrets.redact(text) == "é [secret]' [secret] [secret] [secret] [secret]"
    assert secrets.scan_secrets(docs).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", " \r\n\t", "\\n", "\\r\\n", "\\\\n"])
def test_wrapped_private_keys(line_break):
    # Made up for the test: nested lengths of a key, but no real key.
    key = base64.b64encode(b"\x30\x81\x93\x02\x01\x00" + (b"\x02\x0e" + bytes(range(14))) * 9).decode()
    lines = line_break.join(key[k:k + 64] for k in range(0, len(key), 64))
    text = f"key: |{line_break}BEGIN-{line_break}{lines}{line_break}-END{line_break}MANAGERSANDTHEIRDEPARTMENTS{line_break}{lines}{line_break}more"
    assert [text[s:e] for s, e, kind in secrets.find_secrets(text) if kind == "private_key"] == [lines, lines]
    assert lines not in secrets.redact(text)


def test_encoding(docs, none):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    known.no_truncation()
    known.no_padding()
    content = bpe.read_tokenizer(f"{TOKENIZERS}/word_bpe_49k.json")
    texts = ["It's ÉTÉ ΟΔΟΣ 12'll <|endoftext|> 你好👍🏽", *(t for _, t in rows())]
    coded = bpe.load_automaton(content).encode(texts)
    for text, ids in zip(texts, coded):
        want = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert bpe.load_automaton(content).decode(ids) == known.decode(want, skip_special_tokens=False)
    assert bpe.encode_and_decode(docs, content).count() == len(rows())
    assert bpe.encode_and_decode(none, content).count() == 0


def test_token_attribution(docs, none):
    with open(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = file.read()
    for rule in ("start", "share"):
        found = token_counts.attribute_tokens(docs.dropDuplicates(["doc_id"]).where("doc_id IS NOT NULL"), ranks, rule=rule)
        total = found.groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.first("document_tokens").alias("all")).collect()
        assert all(r.n == pytest.approx(r["all"]) for r in total) and len(total) == len({i for i, _ in rows()} - {None})
    assert token_counts.attribute_tokens(none, ranks).count() == 0


@pytest.mark.parametrize("score,column", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_classifiers(spark, docs, none, score, column):
    rng = random.Random(4)
    marked = [(5000 + i, prose(rng, 40) + (" ### $$$ vile" * 9 if i % 2 else ""), "en") for i in range(240)]
    texts = docs.select("doc_id", "text", "lang").unionAll(spark.createDataFrame(marked, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(i, i % 2) for i, *_ in marked] + [(None, 1), (1, None)], f"doc_id long, {column} int")
    found = score(texts, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(found) == len(marked) + len(rows()) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id and r.doc_id >= 5000 and r.doc_id % 3 == 1]
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in held]) >= 0.95
    assert score(none, labels, F.lit(True)).count() == 0
    assert len({r.score for r in score(texts, labels.limit(0), F.lit(True)).collect()}) == 1


def test_toxicity_learns_from_all_labels(spark):
    """Made-up texts: one toxic word stands only in those toxic texts whose hashed ids come after 4,000 others."""
    rng = random.Random(5)
    ids = [r.id for r in spark.range(8800).orderBy(F.xxhash64("id")).collect()]
    toxic, clean = ids[:4400], ids[4400:]
    marked = [(i, prose(rng, 6) + (" gruesome" if n >= 4000 else " vile"), "en") for n, i in enumerate(toxic)]
    texts = marked + [(i, prose(rng, 7), "en") for i in clean]
    new = [(10_000 + i, prose(rng, 6) + (" gruesome" if i % 2 else ""), "en") for i in range(40)]
    labels = spark.createDataFrame([(i, 1) for i in toxic] + [(i, 0) for i in clean], "doc_id long, toxic int")
    found = toxicity.score_toxicity(spark.createDataFrame(texts + new, "doc_id long, text string, lang string"), labels, F.lit(True))
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in found.where("doc_id >= 10000").collect()]) >= 0.95


def test_pipeline(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, rows()[4][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert out.columns == ["doc_id", "token_ids", "decoded"]
    assert {0, 1, 2, 6} <= kept and not {4, 7, 8, 30} & kept
