"""Phrases, source divergence and toxicity on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import brute
from tickloom.llm import divergence, phrases, toxicity


def _rows(seed: int) -> list[tuple[str | None, str | None, str | None]]:
    """Made-up (lang, source, text) rows: few words, so that phrases repeat, and odd rows among them."""
    rng = random.Random(seed)
    rows: list[tuple[str | None, str | None, str | None]] = []
    for _ in range(300):
        words = [rng.choice(["the", "New", "york", "é1", "a-b", "x", "of the", "\t", "Zeta.", "end\n"]) for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "", None]), " ".join(words)))
    return rows + [("en", "z", None), ("en", "y", ""), ("", None, "one"), ("xx", "a", "..."), ("fr", "a", "new york " * 20000), *rows[:9]]


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "a column with a clashing name", k) for k, row in enumerate(rows)],
                                 "lang string, source string, text string, phrase string, total long").repartition(5)


@pytest.mark.parametrize("least,best", [(30, 2000), (5, 7)])
def test_collocations(spark, least, best):
    rows = _rows(1)
    got = phrases.collocations(_frame(spark, rows), least=least, best=best).collect()
    assert sorted(map(tuple, got)) == brute.collocations([(lang, text) for lang, _, text in rows], least, best)


@pytest.mark.parametrize("block", [3, 200_000])
def test_source_divergence(spark, block, monkeypatch):
    monkeypatch.setattr(divergence, "_BLOCK_COUNTS", block)
    rows = _rows(2)
    got = divergence.source_divergence(_frame(spark, rows), best_terms=4).collect()
    assert sorted(map(tuple, got)) == brute.source_divergence(rows, 4)


def test_shares_are_exact_for_huge_counts():
    counts = np.array([0, 3, 8_999_999_999_999_000])
    words, terms = 9_000_000_000_000_000, 7
    assert divergence.shares(counts, words, terms).tolist() == [1 + 10 ** 9 * (c + 1) // (words + terms) for c in counts.tolist()]


def _marked(spark, n: int):
    """Made-up texts; the made-up slur "grobnik" marks the toxic ones."""
    rng = random.Random(3)
    docs, labels = [(-1, None, 1.0), (-2, "", 1.0)], [(-1, 0), (-2, None), (-3, 1), (5, None)]
    for k in range(n):
        words = ["".join(rng.choices(["ka", "ro", "mi", "thu", "esh"], k=3)) for _ in range(rng.randrange(5, 60))]
        if k % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "Grobniks"])
        docs.append((k, " ".join(words), 1.0))
        labels.append((k, int(k % 4 == 0)))
    docs.append((n, "karo mithu " * 50000 + "grobnik", 1.0))
    return spark.createDataFrame(docs, "doc_id long, text string, toxicity double"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxic_texts_are_told_by_texts_not_learnt(spark):
    docs, labels = _marked(spark, 1200)
    model = toxicity.fit(docs.where("doc_id < 800"), labels, label_texts=150)
    rows = {r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, model).collect()}
    assert len(rows) == 1203 and all(0 <= s <= 1 for s in rows.values())
    assert all((rows[k] >= 0.5) == (k % 4 == 0) for k in range(800, 1200))
    assert rows[1200] >= 0.5 and rows[-1] == rows[-2] < 0.5


def test_one_label_alone_gives_one_score(spark):
    docs, labels = _marked(spark, 40)
    model = toxicity.fit(docs, labels.where("toxic = 0"))
    scores = [r["toxicity"] for r in toxicity.score(docs, model).collect()]
    assert scores == pytest.approx([1 / 32] * len(scores))


def test_statistics_of_tables_without_rows(spark):
    none = _frame(spark, _rows(1)[:1]).where("false")
    docs, labels = _marked(spark, 4)
    assert phrases.collocations(none).count() == 0 and divergence.source_divergence(none).count() == 0
    model = toxicity.fit(docs.where("false"), labels)
    assert toxicity.score(docs.where("false"), model).count() == 0
