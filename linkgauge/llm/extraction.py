"""Extract articles from web pages using wrappers inferred per host.

Every page contributes to its host's wrapper. Each task aligns its own pages, and the partial
wrappers are merged in two stages, so no single task has to process all pages of a large host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from linkgauge.llm.article import extract_article_blocks, score_containers
from linkgauge.llm.frames import (
    ColumnBatch,
    annotate,
    map_slices,
    get_shuffle_partitions,
    store,
)
from linkgauge.llm.markup import Term, parse
from linkgauge.llm.wrappers import merge_wrapper, dumps, expression, loads
from linkgauge.operators.relational import repartition_across_cores

# Maximum total size of wrappers to broadcast. Above this limit the pages are shuffled
# instead, with salting to spread large hosts across tasks.
MAX_BROADCAST_BYTES = 64 * 2**20

_SALTS = 64
_WRAPPER_SCHEMA = "host string, n_pages long, expression string, wrapper string"

ScoredWrapper = tuple[Term, dict[Term, float]]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with ``n_pages``, the ``wrapper`` and a readable ``expression``.

    Pages whose ``url`` is null or has no host are skipped. Ambiguous alignments depend on merge
    order, so partial wrappers are merged in sorted order to keep the result deterministic.
    """
    host_pages = pages.select(_extract_host().alias("host"), "html").where(
        "host IS NOT NULL"
    )
    partial_wrappers = map_slices(
        host_pages, _align_pages, "host string, wrapper string", by="html"
    )
    wrappers = partial_wrappers.withColumn(
        "salt", pmod(xxhash64("wrapper"), lit(_SALTS))
    )
    for keys in (["host", "salt"], ["host"]):
        sorted_wrappers = repartition_across_cores(
            wrappers, *keys
        ).sortWithinPartitions(*keys, "wrapper")
        wrappers = sorted_wrappers.groupBy(*keys).applyInArrow(
            _merge_partial_wrappers, _WRAPPER_SCHEMA
        )
    return store(wrappers)


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article in ``html`` into a ``text`` column, inferring ``wrappers`` if omitted.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    removed. Character references are decoded, and blocks and words are joined by a single space.

    Returns one row per input row. Null pages and pages without an article get empty text. Pages
    without a wrapper are extracted using only their own markup. Any input column named
    ``wrapper`` is dropped.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    size_df = wrappers.selectExpr(
        "ifnull(sum(octet_length(host) + octet_length(wrapper)), 0)"
    )
    pages = pages.drop("wrapper")
    host_wrappers = wrappers.select("host", "wrapper")
    if size_df.first()[0] <= MAX_BROADCAST_BYTES:
        broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(
            dict(host_wrappers.collect())
        )
        tagged_df = pages.withColumn("wrapper", _build_row_tag(_extract_host()))
    else:
        broadcast_wrappers = None
        tagged_df = _colocate_with_wrappers(pages, host_wrappers)
    extracted_df = annotate(
        tagged_df, _Extractor(broadcast_wrappers), "text string", by="html"
    )
    return extracted_df.where("wrapper.stored IS NULL").drop("wrapper")


def _build_row_tag(host: Column, stored: Column | None = None) -> Column:
    """Build a struct of ``host`` and ``stored``, the serialized wrapper (null for page rows)."""
    return struct(host.alias("host"), lit(stored).cast("string").alias("stored"))


def _colocate_with_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Repartition by salted host, with a host's wrapper row before its pages in each partition."""
    salt = pmod(xxhash64("url", "html"), lit(get_shuffle_partitions(pages)))
    host_salts = pages.select(
        _extract_host().alias("host"), salt.alias("salt")
    ).distinct()
    wrapper_tag = _build_row_tag(col("host"), col("wrapper")).withField(
        "salt", col("salt")
    )
    wrapper_rows = host_salts.join(wrappers.hint("merge"), "host").select(
        wrapper_tag.alias("wrapper")
    )
    page_rows = pages.withColumn(
        "wrapper", _build_row_tag(_extract_host()).withField("salt", salt)
    )
    combined = page_rows.unionByName(wrapper_rows, allowMissingColumns=True)
    repartitioned = repartition_across_cores(combined, "wrapper.host", "wrapper.salt")
    return repartitioned.sortWithinPartitions("wrapper.host", isnull("wrapper.stored"))


def _extract_host() -> Column:
    authority = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)", 1
    )
    return nullif(lower(authority), lit(""))


def _align_pages(batch: pa.RecordBatch) -> ColumnBatch:
    wrappers: dict[str, Term] = {}
    for host, html in zip(
        batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
    ):
        page = parse(html)
        if wrappers.setdefault(host, page) is not page:
            merge_wrapper(wrappers[host], page)
    return {
        "host": list(wrappers),
        "wrapper": [dumps(wrapper) for wrapper in wrappers.values()],
    }


def _merge_partial_wrappers(
    key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a host's partial wrappers, keeping only two deserialized at a time."""
    partial_wrappers = (
        loads(stored) for batch in parts for stored in batch["wrapper"].to_pylist()
    )
    wrapper = next(partial_wrappers)
    for other in partial_wrappers:
        merge_wrapper(wrapper, other)
    row = {
        "host": key[0].as_py(),
        "n_pages": wrapper.pages,
        "expression": expression(wrapper),
        "wrapper": dumps(wrapper),
    }
    yield pa.RecordBatch.from_pylist([row])


class _Extractor:
    """Extracts articles from a task's batches. Wrappers can be far larger than pages, so they are
    cached instead of attached to each row, and evicted once their host is absent from a batch.
    """

    def __init__(self, broadcast_wrappers: Broadcast | None):
        self.shared = broadcast_wrappers
        self.rated: dict[str | None, ScoredWrapper | None] = {}

    def __call__(self, batch: pa.RecordBatch) -> ColumnBatch:
        row_tags, texts = batch["wrapper"].to_pylist(), []
        hosts = {row_tag["host"] for row_tag in row_tags}
        self.rated = {
            host: cached for host, cached in self.rated.items() if host in hosts
        }
        for row_tag, html in zip(row_tags, batch["html"].to_pylist(), strict=True):
            host, page = row_tag["host"], parse(html)
            if host not in self.rated:
                self.rated[host] = self._load(host, row_tag["stored"])
            wrapper, scores = self.rated[host] or (page, score_containers(page))
            texts.append(" ".join(extract_article_blocks(page, wrapper, scores)))
        return {"text": texts}

    def _load(self, host: str | None, stored: str | None) -> ScoredWrapper | None:
        stored = self.shared.value.get(host) if self.shared else stored
        if stored is None:
            return None
        wrapper = loads(stored)
        return wrapper, score_containers(wrapper)
