"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymise, mix.

spark-submit corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from linkgauge import build_session
from linkgauge.llm import stages
from linkgauge.llm.frames import store
from linkgauge.llm.queries import read_table

STAGES = [
    ("quality_rules", stages.keep_quality),
    ("near_duplicates", stages.keep_one_of_each_class),
    ("decontamination", stages.keep_uncontaminated),
    ("pii", stages.replace_personal_data),
    ("mixing", stages.mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result."""
    docs = read_table(spark, data_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = store(stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the mix, whose files are in order"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
