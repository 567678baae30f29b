"""Embedding groups against all cosines, on vectors made up for the test."""

import numpy as np
import pytest

from linkrank.llm import embedding_dedup as E


@pytest.mark.parametrize("block", [1000, 4])
def test_groups_match_all_cosines(spark, block, monkeypatch):
    monkeypatch.setattr(E, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 64))
    rows = []
    for i in range(600):
        x = centres[i % 40] + rng.standard_normal(64) * rng.choice([0, 0.05, 0.15])
        rows.append((i * 3, [float(np.float32(v)) for v in x], None if i % 50 == 7 else i % 40 % 3))
    rows += [(2000, None, 1), (2001, [0.0] * 64, 1), (2002, [float("nan")] * 64, 1), (2003, [], 1),
             (2004, [1.0, None] * 32, 1), (2005, [float("inf")] + [1.0] * 63, 1), (2006, [1.0, 0.0], 1), (2007, [2.0, 0.0], 1)]
    got = {r["vec_id"]: r for r in E.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows)
    good = [r for r in rows if r[2] is not None and r[0] < 2000]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    same = np.equal.outer([r[2] for r in good], [r[2] for r in good])
    linked = (unit @ unit.T >= 0.98) & same
    component = np.array([r[0] for r in good])
    while True:
        after = np.where(linked, component, 1 << 40).min(axis=1)
        if (after == component).all():
            break
        component = after
    for r, n, c in zip(good, linked.sum(axis=1) - 1, component):
        assert (got[r[0]]["n_links"], got[r[0]]["component_id"], got[r[0]]["kept"]) == (n, c, c == r[0])
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(2000, 2006))
    assert (got[2007]["n_links"], got[2007]["component_id"]) == (1, 2006)


def test_empty(spark):
    assert E.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
