"""Reading CSV export files as numbered lines, with files split into many byte ranges.

The file contents below are made up for the test.
"""

import gzip
import os

import pytest

from salescope.plans import import_job
from salescope.sources.tables import read_table

from tests.compare import diff


def expected_lines(files):
    out = []
    for name, text in files.items():
        pieces = text.split("\n")
        if pieces and pieces[-1] == "":
            pieces = pieces[:-1]
        out += [(name, i + 1, line) for i, line in enumerate(pieces)]
    return sorted(out)


@pytest.fixture
def small_splits(spark):
    """Force files to be read in byte ranges of a few dozen bytes, several per task."""
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set(keys[0], "97")
    spark.conf.set(keys[1], "1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)


def test_file_import_matches_line_import(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    table = read_table(spark, data_dir, "import_lines")
    files = {}
    for r in table.orderBy("source_file", "line_no").collect():
        files.setdefault(r.source_file, []).append(r.line)
    write_files(tmp_path / "in", {n: "\n".join(lines) + "\n" for n, lines in files.items()})
    from_files = import_job.import_sales_csv_files(spark, str(tmp_path / "in"))
    from_table = import_job.import_sales_csv(spark, data_dir)
    assert from_files.columns == from_table.columns
    problems = diff(from_files.collect(), [tuple(r) for r in from_table.collect()])
    assert not problems, "\n".join(problems)
