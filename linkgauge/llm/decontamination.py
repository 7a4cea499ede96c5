"""Detect benchmark questions in documents, including variants with other numbers, names or units.

Both sides are normalized to *templates*: lowercase words, with a typed placeholder for each
number, name and unit. Sliding windows over the templates are joined by hash. A match requires
consistent placeholder values: they must repeat at the same positions in the document and the item.
Windows are also looked up by their literal tokens, to catch copies whose template is too generic.
An item with too few plain (non-placeholder) words in every window is matched by its full template.
The implementation uses only DataFrame operations.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    least,
    lit,
    regexp_extract_all,
    sequence,
    upper,
    when,
    xxhash64,
    zip_with,
)

from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.llm.frames import filter_by_ids, store
from linkgauge.operators.relational import first_per_key

logger = logging.getLogger(__name__)

# Matches a number, a word or a unit symbol. Any other character is a separator.
TOKEN = r"[\p{L}\p{M}]++|\d++(?:[.,]\d++){0,8}|[%$€£¥°]"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros
    % ° percent degree degrees
""".split()

# Maximum number of benchmark window hashes to broadcast for prefiltering document windows.
# Above this limit, all document windows are shuffled.
MAX_BROADCAST_KEYS = 10_000_000

# Minimum non-numeric tokens for a verbatim window match, since number sequences match by chance.
MIN_VERBATIM_WORDS = 3

_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"

# Each token in a document window must first occur at the same position as the item's token does.
_PLACEHOLDERS_MATCH = """
    array_min(zip_with(tokens, first_uses, (token, use) -> array_position(tokens, token) = use))
"""


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Return one row per document window that matches a ``benchmark`` item.

    Rows have ``doc_id``, the ``start`` token offset, ``item_ids``, the first of them as
    ``item_id``, and a ``verbatim`` flag (exact match ignoring case and punctuation). ``item_ids``
    lists all items that contain the window verbatim or, if none do, all that match its template.

    Items shorter than ``window`` tokens are matched in full. Windows with fewer than ``window / 2``
    plain words only match verbatim. An item that has only such windows is also matched as one
    long window, with placeholder consistency checked throughout. Null text never matches.
    Logs a warning with the number of ``unindexed_items``, if any.
    """
    item_windows = store(_build_item_windows(benchmark, window))
    if unindexed_counts := dict(
        _find_unindexed_items(benchmark, item_windows)
        .groupBy("found_verbatim")
        .count()
        .collect()
    ):
        logger.warning(
            "%d benchmark items can be found only verbatim and %d not at all; see unindexed_items",
            unindexed_counts.get(True, 0),
            unindexed_counts.get(False, 0),
        )
    index = store(_deduplicate_windows(item_windows))
    width_stats = (
        index.groupBy("width")
        .agg(*alias_columns(n_keys="count(*)", reach="max(length)"))
        .collect()
    )
    widths = explode(lit(sorted(row.width for row in width_stats) or [window]))
    windows = _build_windows(
        _build_templates(docs.select("doc_id", "text")).withColumn("width", widths)
    )
    if sum(row.n_keys for row in width_stats) <= MAX_BROADCAST_KEYS:
        windows = windows.join(broadcast(index.select("key")), "key", "semi")
    windows = _slice_windows(
        windows, max((row.reach for row in width_stats), default=window)
    )
    matches = derive(
        windows.join(index, ["key", "width"]), tokens="slice(tokens, 1, length)"
    )
    matches = matches.where(
        f"xxhash64(slice(pattern, 1, length)) = digest AND {_PLACEHOLDERS_MATCH}"
    )
    dedup_keys = ["doc_id", "start", "length"]
    verbatim_expr = "tokens = item_tokens AS verbatim"
    matches = matches.selectExpr(
        *dedup_keys, "item_id", verbatim_expr, "item_ids", "by_wording"
    )
    best_matches = first_per_key(
        matches, dedup_keys, [desc("verbatim"), desc("by_wording"), "item_id"]
    )
    return best_matches.drop("length", "by_wording")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Add the ``contaminated``, ``item_ids``, ``n_matches`` and ``n_verbatim`` columns.

    Rows with the same ``doc_id`` get the same result, and rows with a null ID are never flagged.
    An empty benchmark flags no documents.
    """
    agg_exprs = alias_columns(
        item_ids="array_sort(array_distinct(flatten(collect_set(item_ids))))",
        n_matches="count(*)",
        n_verbatim="count_if(verbatim)",
    )
    match_stats = store(
        find_benchmark_matches(docs, benchmark, window)
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )
    return derive(
        docs.drop("contaminated", *match_stats.columns[1:]).join(
            match_stats, "doc_id", "left"
        ),
        contaminated="n_matches IS NOT NULL",
        item_ids="ifnull(item_ids, array())",
        n_matches="ifnull(n_matches, 0)",
        n_verbatim="ifnull(n_verbatim, 0)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    return filter_by_ids(docs, find_benchmark_matches(docs, benchmark, window), "anti")


def unindexed_items(benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Return each ``item_id`` that cannot be matched by template.

    ``found_verbatim`` indicates whether exact copies can still be detected. Templates shorter than
    half a window, or with fewer than three plain words, would match unrelated text. Items with
    only one or two tokens, or only numbers, would cause false positives even when matched verbatim.
    """
    return _find_unindexed_items(benchmark, _build_item_windows(benchmark, window))


def _find_unindexed_items(benchmark: DataFrame, item_windows: DataFrame) -> DataFrame:
    coverage = item_windows.groupBy("item_id").agg(
        *alias_columns(by_template="any(as_written AND NOT by_wording)")
    )
    items = benchmark.select("item_id").distinct().join(coverage, "item_id", "left")
    unindexed = items.where("by_template IS NOT TRUE")
    return unindexed.selectExpr("item_id", "by_template IS NOT NULL AS found_verbatim")


def _canonical_hash(token: Column, folded: Column) -> Column:
    """Hash a token's placeholder or lowercase form. Mixed-case words are names in any position."""
    return xxhash64(
        when(
            F.ascii(token).between(ord("0"), ord("9")) | folded.isin(NUMBER_WORDS),
            _NUMBER,
        )
        .when(folded.isin(UNITS), _UNIT)
        .when((token != folded) & (token != upper(token)), _NAME)
        .otherwise(folded)
    )


def _build_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercase ``tokens`` and their ``wording`` and ``template`` hashes."""
    tokenized = derive(df, written=regexp_extract_all("text", lit(TOKEN), 0))
    tokenized = derive(tokenized, tokens="transform(written, token -> lower(token))")
    template = zip_with("written", "tokens", _canonical_hash)
    wording = "transform(tokens, token -> xxhash64(token))"
    return derive(tokenized, template=template, wording=wording).drop("text", "written")


def _build_windows(df: DataFrame) -> DataFrame:
    """Emit two rows per ``width``-token window: one keyed by template and one ``by_wording``."""
    starts = "explode(if(size(template) >= width, sequence(0, size(template) - width), NULL))"
    keys = """posexplode(array(
        xxhash64(slice(template, start + 1, width)), xxhash64(slice(wording, start + 1, width))
    ))"""
    return derive(
        df.selectExpr("*", f"{starts} AS start").selectExpr(
            "*", f"{keys} AS (by_wording, key)"
        ),
        by_wording="by_wording = 1",
    )


def _slice_windows(windows: DataFrame, length: int | str) -> DataFrame:
    """Slice ``length`` ``tokens`` at each start, with their wording or template as ``pattern``."""
    return derive(
        windows,
        tokens=f"slice(tokens, start + 1, {length})",
        pattern=f"slice(if(by_wording, wording, template), start + 1, {length})",
    ).drop("template", "wording")


def _count_tokens_excluding(template: Column, *placeholders: str) -> Column:
    excluded_hashes = [xxhash64(lit(placeholder)) for placeholder in placeholders]
    return F.size(F.filter(template, lambda token: ~token.isin(*excluded_hashes)))


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build the ``length``-token windows whose wording or template can identify an item.

    A full item is looked up by the ``key`` of its first window and verified by its ``digest``,
    so varying item lengths need no extra passes over the documents.
    Names are undetectable in all-lowercase or all-uppercase copies, so both forms are indexed too.
    """
    start, width, length, size = *map(col, ("start", "width", "length")), F.size(
        "template"
    )

    def count_plain_words(start: Column, length: Column) -> Column:
        return _count_tokens_excluding(
            F.slice("template", start + 1, length), _NUMBER, _UNIT, _NAME
        )

    def has_enough_plain_words(start: Column) -> Column:
        return 2 * count_plain_words(start, width) >= window

    case_variants = (
        "posexplode(array(text, lower(text), upper(text))) AS (casing, text)"
    )
    items = _build_templates(benchmark.selectExpr("item_id", case_variants))
    items = derive(items, width=least(size, lit(window)))
    items = derive(
        items, dense=~exists(sequence(lit(0), size - width), has_enough_plain_words)
    )
    lengths = "if(dense AND start = 0, array_distinct(array(width, size(template))), array(width))"
    windows = _build_windows(items).selectExpr("*", f"explode({lengths}) AS length")

    is_full_item = length == size
    n_words = _count_tokens_excluding(F.slice("template", start + 1, length), _NUMBER)
    is_specific_wording = (
        when(is_full_item, length).otherwise(n_words) >= MIN_VERBATIM_WORDS
    ) & (n_words > 0)
    is_specific_template = (2 * length >= window) & (
        count_plain_words(start, length) >= MIN_VERBATIM_WORDS
    )
    is_indexable = (
        has_enough_plain_words(start)
        | (is_full_item & is_specific_template)
        | (col("by_wording") & is_specific_wording)
    )
    return _slice_windows(windows.where(is_indexable), "length").selectExpr(
        "key",
        "width",
        "length",
        "item_id",
        "by_wording",
        "casing = 0 AS as_written",
        "xxhash64(pattern) AS digest",
        "tokens AS item_tokens",
        "transform(tokens, token -> array_position(tokens, token)) AS first_uses",
    )


def _deduplicate_windows(item_windows: DataFrame) -> DataFrame:
    """Deduplicate windows by wording, or by template and value repetition pattern.

    Items that share a window are collected into ``item_ids`` to avoid join fan-out.
    """
    agg_exprs = alias_columns(
        first="min(struct(item_id, item_tokens))", ids="collect_set(item_id)"
    )
    dedup_keys = ["key", "width", "length", "digest", "first_uses"]
    windows = item_windows.groupBy(*dedup_keys).agg(*agg_exprs)
    return windows.selectExpr(*dedup_keys, "first.*", "array_sort(ids) AS item_ids")
