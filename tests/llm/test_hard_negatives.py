import numpy as np
from pyspark.sql import functions as F

from pickstar.llm.hard_negatives import mine_hard_negatives, strassen

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def test_strassen_equals_the_plain_product():
    rng = np.random.default_rng(1)
    for m, k, n in ((1, 1, 1), (33, 70, 35), (64, 64, 64), (101, 37, 130), (40, 0, 3)):
        a, b = rng.integers(-2**26, 2**26, (m, k)), rng.integers(-2**26, 2**26, (k, n))
        assert (strassen(a, b) == a @ b).all()


def by_hand(rows, positives=5, negatives=10):
    """Plain loops over whole-numbered vectors."""
    whole = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows}
    score = lambda i, j: sum(x * y for x, y in zip(whole[i][1], whole[j][1], strict=True))
    found = set()
    for i in (i for i in whole if i % 10 == 0):
        order = sorted((j for j in whole if j != i and len(whole[j][1]) == len(whole[i][1])), key=lambda j: (-score(i, j), j))
        for p in [j for j in order if whole[j][0] == whole[i][0]][:positives]:
            inside = [j for j in order if whole[j][0] != whole[i][0] and 30 * score(i, p) <= 100 * score(i, j) <= 90 * score(i, p)]
            found |= {(i, p, k + 1, j, score(i, p), score(i, j)) for k, j in enumerate(inside[:negatives])}
    return found


def test_every_window_holds_the_best_rows_of_other_labels(spark):
    rng = np.random.default_rng(2)
    # Coarse components give many ties; one label has half of the rows.
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2])), (rng.integers(-3, 8, 6 if i % 9 else 3) / 4).tolist()) for i in range(300)]
    rows += [(1000 + i, 1, rows[5][2]) for i in range(40)]
    odd = [(None, 1, [1.0] * 6), (2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [float("nan")] + [1.0] * 5),
           (2030, 1, [None] + [1.0] * 5), (2040, 1, [float("inf")] + [1.0] * 5), (2050, 1, [1e30] * 6)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    want = by_hand(rows)
    for at_once in (16_384, 7):
        found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, anchors_at_once=at_once).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []
    alone = spark.createDataFrame([(1, 1, [1.0], ""), (2, 2, [1.0], ""), (3, 3, [], "")], SCHEMA)
    assert mine_hard_negatives(alone, F.lit(True)).collect() == []
