"""Test that text output is split into part files whose size stays bounded as the input grows."""

import pytest
from pyspark.sql.functions import col, rpad, when

from groundstop.storage import text_files
from groundstop.storage.text_files import write_lines


def make_numbered_lines(spark, line_cnt, width):
    """Build lines containing their line number, in descending order. Every tenth goes to the "short" file."""
    return spark.range(line_cnt, 0, -1, 4).select(
        when(col("id") % 10 == 0, "short").otherwise("long").alias("file_name"),
        col("id").alias("line_no"),
        rpad(col("id").cast("string"), width, " ").alias("line_text"),
    )


def write_and_list_parts(lines_df, folder):
    write_lines(lines_df, ["file_name"], "line_text", str(folder / "files"))
    return sorted(folder.glob("files/file_name=*/part-*"))


def assert_complete_and_ordered(part_files, line_cnt):
    actual = [
        (part.parent.name, int(line))
        for part in part_files
        for line in part.read_text().split()
    ]
    file_name_by_line = {
        n: "long" if n % 10 else "short" for n in range(1, line_cnt + 1)
    }
    assert actual == sorted(
        (f"file_name={name}", n) for n, name in file_name_by_line.items()
    )


def test_large_compressible_file_is_split_across_tasks(spark, tmp_path):
    part_files = write_and_list_parts(
        make_numbered_lines(spark, 1000, width=80_000), tmp_path
    )
    assert max(part.stat().st_size for part in part_files) < 40 * 2**20
    assert_complete_and_ordered(part_files, 1000)


@pytest.mark.parametrize("line_cnt", [400, 4000])
def test_part_file_size_stays_bounded_as_line_count_grows(
    spark, tmp_path, monkeypatch, line_cnt
):
    monkeypatch.setattr(text_files, "PART_BYTES", 100_000)
    part_files = write_and_list_parts(
        make_numbered_lines(spark, line_cnt, width=1000), tmp_path
    )
    assert max(part.stat().st_size for part in part_files) < 150_000
    assert_complete_and_ordered(part_files, line_cnt)


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write_and_list_parts(make_numbered_lines(spark, 0, width=10), tmp_path) == []
