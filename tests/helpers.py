"""Small DataFrames of landing rows built inside tests."""

from __future__ import annotations


def line_rows(spark, lines, file="in/f-0000000", with_arrival=False):
    """Landing rows (line_id, file, line_no, line) for ``lines`` in order."""
    rows = [(i + 1, file, i, line) for i, line in enumerate(lines)]
    if with_arrival:
        import datetime
        at = datetime.datetime(2026, 10, 1)
        return spark.createDataFrame([r + (at,) for r in rows],
                                     "line_id bigint, file string, line_no bigint, line string, "
                                     "arrived_at timestamp")
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, line string")


def files_rows(spark, files: dict[str, list[str]]):
    """Landing rows for several files, ids unique across files."""
    rows, next_id = [], 1
    for name, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((next_id, name, i, line))
            next_id += 1
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, line string")
