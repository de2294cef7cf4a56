import random

import numpy as np
import pandas as pd
import pytest

from housefeed.llm import source_mix
from housefeed.llm.source_mix import document_sizes, mix_sources, mixed_documents, settle

SIZED = "doc_id long, source string, size long"


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """The targets by giving out words until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rate = left / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and weight[s] * rate > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * rate for s in names}
        full |= over


@pytest.mark.parametrize("leaf_rows", [source_mix.LEAF_ROWS, 7])
def test_sources_meet_their_targets(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(source_mix, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(source_mix, "CHILDREN", 4)
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", "z", None]), rng.choice([0, 1, 5, 80, 300])) for i in range(600)]
    table = spark.createDataFrame(rows, SIZED)
    got = mix_sources(table).toPandas()
    sizes = pd.DataFrame(rows, columns=["i", "s", "n"]).groupby("s", dropna=False)["n"].sum()
    expected = _targets({None if isinstance(s, float) else s: n for s, n in sizes.items()})
    got["taken"] = got["copies"] * got["size"]
    for source, part in got.groupby("source", dropna=False):
        name = source if isinstance(source, str) else None
        assert part["target"].iloc[0] == pytest.approx(expected[name])
        assert abs(part["taken"].sum() - expected[name]) <= 300
    assert len(got) == len(rows) and got["copies"].between(0, 2).all()
    again = mix_sources(table.repartition(5)).toPandas()
    order = ["doc_id"]
    assert got.sort_values(order)["copies"].tolist() == again.sort_values(order)["copies"].tolist()


def test_rounding_is_fair():
    part = pd.DataFrame({"doc_id": range(6), "source": "a", "size": [1, 2, 3, 4, 5, 6], "fraction": 0.4})
    mean = np.mean([settle(part, [seed]).sort_values("doc_id")["fraction"] for seed in range(3000)], axis=0)
    assert np.allclose(mean, 0.4, atol=0.04)


def test_rows_of_the_mix_keep_their_columns(documents):
    table = documents("one two", None, "three", source=None)
    mixed = mixed_documents(table)
    assert mixed.columns == table.columns
    assert {r.size for r in document_sizes(table).collect()} == {0, 1, 2}
    assert mix_sources(document_sizes(table.limit(0))).count() == 0
