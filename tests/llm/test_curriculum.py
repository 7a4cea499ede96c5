from __future__ import annotations

import random
from collections import Counter

import pytest

from linkgauge.llm.curriculum import MixConfig, Schedule, plan_mix, build_training_order
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    table,
    split_words,
)


def make_corpus(spark, doc_counts: dict[str | None, int], extra_rows=()):
    rng = random.Random(0)
    rows = [
        {"source": source, "text": generate_text(0, rng.randint(1, 30))}
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    return table(
        spark,
        [row | {"doc_id": doc_id} for doc_id, row in enumerate([*rows, *extra_rows])],
    )


def expected_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets: dict = {}
    while True:
        remaining_budget = 1.5 * source_sizes.total() - sum(capped_targets.values())
        targets = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, target in targets.items()
            if target > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_mix_meets_per_source_targets(spark):
    doc_counts = {
        "hot": 400,
        "B": 5,
        "a": 60,
        "é": 90,
        "null": 30,
        "": 50,
        "src10": 70,
        None: 40,
    }
    docs_df = make_corpus(
        spark,
        doc_counts,
        [{"source": "odd", "text": text} for text in EDGE_CASE_TEXTS[:3]],
    )
    rows = collect_sorted(plan_mix(docs_df))
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += len(split_words(row["text"]))
        sampled_words[row["source"]] += row["taken"]
    targets = expected_targets(source_sizes)
    for row in rows:
        assert row["size"] == len(split_words(row["text"]))
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert collect_sorted(plan_mix(docs_df.repartition(3))) == rows


def test_training_order_follows_schedules(spark):
    schedules = {
        "rising": Schedule.ramp(0, 2),
        "falling": Schedule.ramp(2, 0),
        "late": Schedule([(0, 0), (0.5, 0), (0.5, 2), (1, 2)]),
        "unused": Schedule.ramp(0, 0),
    }
    docs_df = make_corpus(spark, dict.fromkeys(schedules, 300))
    samples = build_training_order(docs_df, MixConfig(by_source=schedules)).collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )

    def cumulative_fraction(source: str, progress: float) -> float:
        source_samples = [sample for sample in samples if sample.source == source]
        return sum(s.words for s in source_samples if s.position <= progress) / sum(
            s.words for s in source_samples
        )

    for progress in (0.2, 0.5, 0.8, 1):
        assert cumulative_fraction("rising", progress) == pytest.approx(
            progress**2, abs=0.01
        )
        assert cumulative_fraction("falling", progress) == pytest.approx(
            1 - (1 - progress) ** 2, abs=0.01
        )
        assert cumulative_fraction("late", progress) == pytest.approx(
            max(2 * progress - 1, 0), abs=0.01
        )
    assert "unused" not in {sample.source for sample in samples}
    assert {sample.epoch for sample in samples} == {0, 1}


@pytest.mark.parametrize("knots", [[(0, 1)], [(0.1, 1), (1, 1)], [(0, -1), (1, 1)]])
def test_rejects_invalid_schedule(knots):
    with pytest.raises(ValueError):
        Schedule(knots)
