"""Token totals maintained incrementally from signed deltas, without a full recount.

The ledger is an append-only log of *entries*: a document's counts with sign +1 on insert, and the
same counts with sign -1 on delete. An update writes one of each. Totals are additive, so a batch's
entries are added to the previous totals, and only new or changed texts are tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.llm.frames import store
from linkgauge.llm.tokenizer import Tokenizer, count_tokens
from linkgauge.operators.relational import join_null_safe
from linkgauge.schemas import LONG, STRING, build_schema
from linkgauge.sources.inputs import create_small_dataframe
from linkgauge.sources.tables import BatchTables

_KEY_SCHEMA = build_schema(source=STRING, lang=STRING, tokenizer=STRING)
_TOTALS_SCHEMA = build_schema(_KEY_SCHEMA, n_docs=LONG, n_bytes=LONG, n_tokens=LONG)
_DOC_COUNTS_SCHEMA = build_schema(
    _KEY_SCHEMA, doc_id=LONG, text_hash=LONG, n_bytes=LONG, n_tokens=LONG
)
_ENTRY_SCHEMA = build_schema(_DOC_COUNTS_SCHEMA, sign=LONG)
_BATCH_SCHEMA = build_schema(name=STRING, tokenizer=STRING)


class TokenLedger:
    """Token counts for one ``tokenizer``, stored in ``folder``. Supports one writer at a time.

    Several tokenizers may share a folder. Batches are identified by name, and commits are
    atomic and idempotent, so any batch can safely be retried.

    A null source or language forms its own group, and a null text has no tokens. Identical rows
    in a batch are deduplicated. Distinct rows sharing a ``doc_id``, including null, are all
    counted, and are replaced or deleted together.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer):
        self.tables = BatchTables(spark, folder)
        self.tokenizer = tokenizer

    def totals(self) -> DataFrame:
        """Return document, byte and token totals by source, language and tokenizer version."""
        return self.tables.snapshot("totals", _TOTALS_SCHEMA)

    def documents(self) -> DataFrame:
        """Return the counts for each document currently in the corpus."""
        return _get_active_counts(self._entries())

    def apply(
        self,
        batch_name: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch of changes. Return False if the batch was already committed.

        ``upserts`` holds documents to insert or replace, matched on ``doc_id``.
        ``deletes`` holds the ``doc_id`` of other documents to delete; unknown ids are ignored.
        """
        if self._has(batch_name):
            return False
        upsert_counts = (
            self._nothing() if upserts is None else store(self._count(upserts))
        )
        affected_ids = upsert_counts.select("doc_id")
        if deletes is not None:
            affected_ids = affected_ids.union(deletes.select("doc_id"))
        affected_entries = join_null_safe(
            self._entries(), affected_ids.distinct(), ["doc_id"], "semi"
        )
        self._commit(
            batch_name, come=upsert_counts, gone=_get_active_counts(affected_entries)
        )
        return True

    def sync(self, batch_name: str, corpus: DataFrame) -> bool:
        """Sync the ledger to the ``corpus`` snapshot. Return False if the batch was already committed."""
        if self._has(batch_name):
            return False
        join_keys = ["doc_id", "source", "lang", "text_hash"]
        incoming_docs = _fingerprint_docs(corpus)
        existing_counts = store(self.documents())
        stale_counts = existing_counts
        if not existing_counts.isEmpty():
            # Detect changes by hash to avoid shuffling all the texts when only a few have changed.
            incoming_keys = store(incoming_docs.select(*join_keys))
            stale_counts = join_null_safe(
                existing_counts, incoming_keys, join_keys, "anti"
            )
            changed_keys = store(
                join_null_safe(
                    incoming_keys, existing_counts, join_keys, "anti"
                ).distinct()
            )
            incoming_docs = join_null_safe(
                incoming_docs, changed_keys, join_keys, "semi"
            )
        self._commit(batch_name, come=self._count(incoming_docs), gone=stale_counts)
        return True

    def _nothing(self) -> DataFrame:
        return create_small_dataframe(self.tables.spark, [], _DOC_COUNTS_SCHEMA)

    def _own(self, df: DataFrame) -> DataFrame:
        return df.where(col("tokenizer") == self.tokenizer.version)

    def _entries(self) -> DataFrame:
        return self._own(self.tables.log("entries", _ENTRY_SCHEMA))

    def _has(self, batch_name: str) -> bool:
        batches = self._own(self.tables.log("batches", _BATCH_SCHEMA))
        return not batches.where(col("name") == batch_name).isEmpty()

    def _count(self, docs: DataFrame) -> DataFrame:
        doc_counts = derive(
            count_tokens(_fingerprint_docs(docs), self.tokenizer),
            tokenizer=lit(self.tokenizer.version),
            n_bytes="bigint(ifnull(octet_length(text), 0))",
        )
        return doc_counts.select(*_DOC_COUNTS_SCHEMA.names).distinct()

    def _commit(self, batch_name: str, come: DataFrame, gone: DataFrame) -> None:
        signed_counts = derive(come, sign="1L").unionByName(derive(gone, sign="-1L"))
        entries = self.tables.append("entries", signed_counts)
        deltas = entries.select(
            *_KEY_SCHEMA.names,
            *alias_columns(
                n_docs="sign", n_bytes="sign * n_bytes", n_tokens="sign * n_tokens"
            ),
        )
        sums = alias_columns(
            n_docs="sum(n_docs)", n_bytes="sum(n_bytes)", n_tokens="sum(n_tokens)"
        )
        totals = (
            self.totals().unionByName(deltas).groupBy(*_KEY_SCHEMA.names).agg(*sums)
        )
        self.tables.replace("totals", totals.where("n_docs > 0"))
        batch = create_small_dataframe(
            self.tables.spark, [(batch_name, self.tokenizer.version)], _BATCH_SCHEMA
        )
        self.tables.append("batches", batch)
        self.tables.commit()


def _fingerprint_docs(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "source",
        "lang",
        "text",
        "xxhash64(text) AS text_hash",
    )


def _get_active_counts(entries: DataFrame) -> DataFrame:
    """Return the document counts that have not been retracted by a later entry."""
    balances = entries.groupBy(*_DOC_COUNTS_SCHEMA.names).agg(
        *alias_columns(balance="sum(sign)")
    )
    return balances.where("balance > 0").drop("balance")
