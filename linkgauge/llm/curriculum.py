"""Mix sources by target weights that vary during training, using only DataFrame operations.

A source's *schedule* is its piecewise-linear weight over training progress from 0 to 1.
The schedule's integral determines the source's share of the words. The integral up to a given
point is its cumulative demand, so inverting it gives each document's position in training.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    ifnull,
    inline,
    least,
    lit,
    regexp_count,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from linkgauge.functions.expressions import derive, alias_columns, quoted
from linkgauge.llm.frames import get_shuffle_partitions, store
from linkgauge.llm.words import WORD
from linkgauge.operators.series import Series, greatest, total
from linkgauge.operators.skew import Groups


@dataclass(frozen=True)
class Schedule:
    """(progress, weight) knots from progress 0 to 1. Two knots at equal progress form a step."""

    knots: Sequence[tuple[float, float]]

    def __post_init__(self):
        positions, weights = zip(*self.knots, strict=True)
        if (positions[0], positions[-1]) != (0, 1) or list(positions) != sorted(
            positions
        ):
            raise ValueError(
                "a schedule's knots must run in order from progress 0 to 1"
            )
        if min(weights) < 0:
            raise ValueError("a weight cannot be negative")

    @classmethod
    def ramp(cls, start_weight: float, end_weight: float) -> Schedule:
        return cls([(0, start_weight), (1, end_weight)])

    @property
    def integrals(self) -> list[float]:
        """The integral of the weight up to each knot."""
        areas = (
            (t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in pairwise(self.knots)
        )
        return list(accumulate(areas, initial=0.0))

    def moment(self, fraction: Column) -> Column:
        """Return the progress at which the integral reaches ``fraction`` (> 0) of its total."""
        demand = fraction * self.integrals[-1]
        progress = lit(0.0)
        segments = zip(pairwise(self.knots), pairwise(self.integrals), strict=True)
        for ((t0, w0), (t1, w1)), (start_area, end_area) in segments:
            if end_area > start_area:
                area = demand - start_area
                slope = (w1 - w0) / (t1 - t0)
                weight = sqrt(F.greatest(w0**2 + 2 * slope * area, lit(0.0)))
                progress = when(area > 0, t0 + 2 * area / (w0 + weight)).otherwise(
                    progress
                )
        return progress


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a data mix.

    Schedules in ``cycle`` are assigned round-robin to sources in code point order, nulls last;
    ``by_source`` overrides that assignment. The total budget is ``volume`` times the corpus word
    count. Each source is capped at ``max_epochs`` times its own word count, and any shortfall is
    redistributed by weight.
    """

    cycle: Sequence[Schedule] = (Schedule.ramp(1, 1),)
    by_source: Mapping[str, Schedule] = field(default_factory=dict)
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    @property
    def schedules(self) -> list[Schedule]:
        return [*self.cycle, *self.by_source.values()]


# Mean weights of 5, 2 and 1. The highest weight ramps up during training and the others decay.
DEFAULT_MIX = MixConfig(
    cycle=(Schedule.ramp(4, 6), Schedule.ramp(2.5, 1.5), Schedule.ramp(1.5, 0.5)),
    volume=1.5,
)


def word_count(text_col: str) -> Column:
    return regexp_count(ifnull(text_col, lit("")), lit(WORD))


def plan_mix(
    docs: DataFrame, mix: MixConfig = DEFAULT_MIX, size: Column | None = None
) -> DataFrame:
    """Add columns describing how much of each document is sampled, and when.

    ``size`` is the document's word count, ``source_size`` and ``target`` are its source's word
    count and budget, and ``taken`` is the total words sampled over all its ``draws``. Each draw
    has an ``epoch``, a count of ``words`` and a ``position`` from 0 to 1. A source's documents are
    sampled in seeded random order, and the last draw is truncated to the remaining budget.
    Pass a precomputed ``size``, in words or tokens, to avoid needing the text column.

    Null or empty text has size 0 and is never sampled. A null source is treated as its own source.
    Every row is a document, including duplicates and rows without a ``doc_id``. The result is
    deterministic.
    """
    added_cols = ["size", "source_size", "target", "taken", "draws"]
    # Split each source's running total into buckets (``lane``) by range of the random sort key.
    bucket_width = 2**62 // (4 * get_shuffle_partitions(docs))
    keyed_docs = docs.select(
        struct(*map(quoted, docs.drop(*added_cols).columns)).alias("document"),
        "doc_id",
        *alias_columns(
            # A non-null join key that preserves source order, with nulls last.
            source="ifnull(concat('=', source), 'null')",
            size=zeroifnull(word_count("text") if size is None else size).cast("long"),
            turn=f"shiftrightunsigned(xxhash64(doc_id, {mix.seed}), 2)",
        ),
    )
    keyed_docs = derive(keyed_docs, lane=f"turn DIV {bucket_width}")
    buckets = store(
        keyed_docs.groupBy("source", "lane").agg(*alias_columns(words="sum(size)"))
    )
    source_window = Window.partitionBy("source").orderBy("lane")
    offsets = derive(
        buckets, lane_start=F.sum("words").over(source_window) - col("words")
    )
    offsets = store(
        offsets.drop("words").join(_compute_source_targets(buckets, mix), "source")
    )

    bucket_window = Window.partitionBy("source", "lane").orderBy(
        "turn", "doc_id", "size"
    )
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = keyed_docs.join(offsets, ["source", "lane"])
    with_offsets = derive(
        with_offsets, start=col("lane_start") + running_size - col("size")
    )
    plan = derive(with_offsets, draws=_compute_draws(mix))
    plan = derive(
        plan, taken="aggregate(draws.words, 0L, (total, words) -> total + words)"
    )
    return plan.select("document.*", *added_cols)


def build_training_order(docs: DataFrame, mix: MixConfig = DEFAULT_MIX) -> DataFrame:
    """Return a row per ``plan_mix`` draw, with ``epoch`` and ``words``, sorted by ``position``."""
    docs = docs.drop("epoch", "words", "position")
    plan = plan_mix(docs, mix).drop("source_size", "target", "taken")
    return plan.select("*", inline("draws")).drop("draws").orderBy("position", "doc_id")


def _compute_source_targets(buckets: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute each source's size, schedule and target. Scales to any number of sources.

    Uses water-filling: each target is a common level times the source's weight, up to its cap.
    Assuming that the first k sources to saturate are capped gives a lower bound on the level,
    which is exact for the correct k, so the level is the maximum of these candidates.
    """
    sources = buckets.groupBy("source").agg(
        *alias_columns(source_size="sum(words)", corpus="0")
    )
    corpus = Groups.measure(sources, ["corpus"])
    schedule_index = (col("place") - 1) % len(mix.cycle)
    for index, name in enumerate(mix.by_source, len(mix.cycle)):
        schedule_index = when(col("source") == f"={name}", index).otherwise(
            schedule_index
        )
    weights = lit([schedule.integrals[-1] for schedule in mix.schedules])
    weighted = (
        Series.of(sources, corpus, ["source"])
        .running(place=total("1"))
        .derive(
            schedule=schedule_index, most=col("source_size") * float(mix.max_epochs)
        )
        .derive(weight=weights[col("schedule")])
        .derive(full_at="ifnull(try_divide(most, weight), double('inf'))")
    )
    remaining_budget = col("corpus_size") * float(mix.volume) - zeroifnull("filled")
    return (
        Series.of(weighted.rows, corpus, ["full_at", "source"])
        .overall(corpus_size=total("source_size"), all_weight=total("weight"))
        .preceding(filled=total("most"), filled_weight=total("weight"))
        .derive(
            trial=try_divide(
                remaining_budget, expr("all_weight - zeroifnull(filled_weight)")
            )
        )
        .overall(level=greatest("if(weight > 0, trial, 0)"))
        .derive(target="least(most, weight * level)")
        .rows.select("source", "source_size", "schedule", "target")
    )


def _compute_draws(mix: MixConfig) -> Column:
    """Build the draws array for a document at word offset ``start`` in each epoch of its source."""
    budget = least(F.round("target"), floor(col("source_size") * mix.max_epochs)).cast(
        "long"
    )

    def get_offset(epoch: Column) -> Column:
        return epoch * col("source_size") + col("start")

    def build_draw(epoch: Column) -> Column:
        words = least(col("size"), budget - get_offset(epoch))
        fraction = (get_offset(epoch) + words / 2) / budget
        positions = (
            when(col("schedule") == index, schedule.moment(fraction))
            for index, schedule in enumerate(mix.schedules)
        )
        return struct(
            *alias_columns(epoch=epoch, words=words, position=coalesce(*positions))
        )

    epochs = lit(list(range(math.ceil(mix.max_epochs))))
    sampled_epochs = F.filter(
        epochs, lambda epoch: (col("size") > 0) & (get_offset(epoch) < budget)
    )
    return transform(sampled_epochs, build_draw)
