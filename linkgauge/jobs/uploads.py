"""Load uploaded CSV files into typed tables, atomically and exactly once per file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.jobs.parallel import run_concurrently
from linkgauge.operators.records import upload_records
from linkgauge.operators.relational import first_per_key, union_all
from linkgauge.schemas import DIMENSION, LONG, POLL, STRING, build_schema
from linkgauge.sources.scratch import materialize
from linkgauge.sources.tables import BatchTables

UPLOAD_SCHEMAS = {"polls": POLL, "master": DIMENSION}
LEDGER_SCHEMA = build_schema(
    upload_id=LONG,
    file_name=STRING,
    layout=STRING,
    status=STRING,
    rows_loaded=LONG,
    body_hash=STRING,
)

_FILE_KEY = ["layout", "file_name", "body_hash"]


def parse_upload_records(uploads: DataFrame, layout: str) -> DataFrame:
    """Parse the uploads with the given ``layout`` into typed records."""
    return upload_records(
        uploads.where(col("layout") == layout), UPLOAD_SCHEMAS[layout]
    )


class UploadLoader:
    """Maintains one table per layout and a ledger of upload statuses, committed atomically."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.tables = BatchTables(spark, table_dir)

    def ledger(self) -> DataFrame:
        return self.tables.log("ledger", LEDGER_SCHEMA).drop("batch")

    def read(self, layout: str) -> DataFrame:
        return self.tables.log(layout, UPLOAD_SCHEMAS[layout]).drop("batch")

    def load(self, uploads: DataFrame) -> int:
        """Process uploads not yet in the ledger and return the number of files loaded."""
        pending_uploads = uploads.join(self.ledger(), "upload_id", "anti")
        if pending_uploads.isEmpty():
            return 0
        loaded_entries = self.tables.append(
            "ledger", self._decide(pending_uploads)
        ).where("status = 'loaded'")
        accepted_uploads = uploads.join(loaded_entries, "upload_id", "semi")

        def append_records(layout: str) -> None:
            self.tables.append(
                layout,
                parse_upload_records(accepted_uploads, layout).select(
                    *UPLOAD_SCHEMAS[layout].names
                ),
            )

        append_actions = (partial(append_records, layout) for layout in UPLOAD_SCHEMAS)
        file_count, *_ = run_concurrently(
            self.tables.spark, loaded_entries.count, *append_actions
        )
        self.tables.commit()
        return file_count

    def _decide(self, pending_uploads: DataFrame) -> DataFrame:
        """Mark each upload as rejected (invalid), loaded (first copy) or skipped (duplicate)."""
        validation_results = (
            union_all(
                parse_upload_records(pending_uploads, layout).select(
                    "upload_id", "is_valid"
                )
                for layout in UPLOAD_SCHEMAS
            )
            .groupBy("upload_id")
            .agg(*alias_columns(records="count(*)", all_valid="bool_and(is_valid)"))
        )
        hashed_uploads = derive(pending_uploads, body_hash="sha2(body, 256)").drop(
            "body"
        )
        is_valid_file = col("layout").isin(*UPLOAD_SCHEMAS) & expr(
            "all_valid IS NOT FALSE"
        )
        files = materialize(
            derive(
                hashed_uploads.join(validation_results, "upload_id", "left"),
                is_sound=is_valid_file,
            )
        )
        new_files = (
            first_per_key(
                files.where("is_sound"), _FILE_KEY, ["uploaded_at", "upload_id"]
            )
            .join(self.ledger().where("status = 'loaded'"), _FILE_KEY, "anti")
            .selectExpr("upload_id", "true AS is_new")
        )
        return derive(
            files.join(new_files, "upload_id", "left"),
            status="if(is_new, 'loaded', if(is_sound, 'skipped', 'rejected'))",
            rows_loaded="if(is_new, zeroifnull(records), 0)",
        ).select(*LEDGER_SCHEMA.names)
