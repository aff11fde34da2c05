import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from pickstar.llm.resampling import draw_like_target

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]


def by_hand(docs, target, longest, percent):
    source = Counter(b for _, text in docs for b in features(text, longest)[1])
    aim = Counter(b for text in target for b in features(text, longest)[1])
    s, t = source.total() + 50, aim.total() + 50
    gain = {b: math.floor(1000 * math.log((aim[b] + 1) * s / ((source[b] + 1) * t))) for b in range(50)}
    rows, able = [], []
    for doc_id, text in docs:
        words, found = features(text, longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        score = None
        if doc_id is not None:
            chance = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
            score = weight + math.floor(-1000 * math.log(-math.log(chance)))
        rows.append([doc_id, len(found), weight, score, None])
        able += [rows[-1]] if words >= 3 else []
    order = sorted((r for r in able if r[0] is not None), key=lambda r: (-r[3], r[0]))
    for k, row in enumerate(order[:percent * len(able) // 100]):
        row[4] = k + 1
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw_equal_plain_python(spark, longest):
    docs = [(i, " ".join(f"W{(i * k) % 23}é-{k % 5}" for k in range(i % 12))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, " \t.,;\n"), (503, "ÀÉ İ ß 中文 日本語"), (504, "one " * 50_000), (None, "no id here"),
             (505, "same same same same"), (505, "same same same same"), (506, "a\x00b c\x7fd")]
    target = ["w1é w2é w3é", "中文 zwei drei", None, ""]
    frame = spark.createDataFrame([(*d, 9) for d in docs], "doc_id long, text string, rank int").repartition(3)
    found = draw_like_target(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, seed=7,
                             longest=longest, buckets=50, least_words=3).collect()
    assert Counter(map(tuple, found)) == by_hand(docs, target, longest, 40)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert draw_like_target(empty, empty.select("text")).collect() == []
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [tuple(r)[:2] + (r.rank,) for r in draw_like_target(one, empty.select("text")).collect()] == [(1, 3, None)]
