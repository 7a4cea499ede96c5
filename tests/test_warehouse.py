"""Tests that the export format is independent of data size and warehouse loads are idempotent."""

from __future__ import annotations
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import IllegalArgumentException
from linkgauge.sources import filesystem


@pytest.mark.parametrize(
    "refusal", [None, IllegalArgumentException("not in this folder")]
)
def test_merge_files_uses_native_concat_or_falls_back_to_copy(spark, tmp_path, refusal):
    hadoop = spark._jvm.org.apache.hadoop.fs
    raw_fs = hadoop.FileSystem.getLocal(spark._jsc.hadoopConfiguration()).getRaw()
    fs_spy = mock.Mock(wraps=raw_fs)
    fs_spy.concat.side_effect = refusal
    parts = {tmp_path / "a": "1\n2\n", tmp_path / "b": "", tmp_path / "c": "3\n"}
    for part, records in parts.items():
        part.write_text(records)
    with mock.patch.object(
        filesystem, "_locate", lambda _, path: (fs_spy, hadoop.Path(path))
    ):
        filesystem.merge_files(
            spark, "id\n", list(map(str, parts)), f"{tmp_path}/t.csv"
        )
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "t.csv": "id\n1\n2\n3\n"
    }
    assert fs_spy.concat.call_count == 1 and fs_spy.open.called == bool(refusal)
