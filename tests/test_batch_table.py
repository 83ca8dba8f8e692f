"""Test that streaming output tables expose each batch exactly once, despite retries or failures."""

import shutil
from pathlib import Path

import pytest

from tickloom.runtime import create_small_df
from tickloom.sources.batch_table import BatchTable

SCHEMA = "symbol string, date_string string, value int"


@pytest.fixture(params=[(), ("symbol",)], ids=["appended", "upserted"])
def table(spark, tmp_path, request):
    return BatchTable(spark, str(tmp_path / "table"), SCHEMA, request.param)


def write(table, *batch_ids):
    """Write batches that each contain one unique symbol and one symbol shared by all batches."""
    for batch_id in batch_ids:
        row = {"symbol": "shared", "date_string": "2019-02-04", "value": batch_id}
        rows = [row, row | {"symbol": f"own{batch_id}"}]
        table.write(create_small_df(table.spark, rows, SCHEMA), batch_id)


def assert_table_rows(table, df, num_batches):
    shared_values = [num_batches - 1] if table.keys else list(range(num_batches))
    assert sorted(row.value for row in df.collect()) == sorted(
        [*range(num_batches), *shared_values]
    )


def test_read_ignores_duplicate_and_uncommitted_attempts(table):
    assert table.read().isEmpty()
    write(table, 0, 1, 1, 2)
    next(Path(table.path).glob("batch_id=2/*/_SUCCESS")).unlink()
    assert_table_rows(table, table.read(), 2)
    assert_table_rows(table, table.read(before=1), 1)


def test_compaction_is_incremental_and_returns_obsolete_directories(table):
    for batch_ids, obsolete_ids in (((0, 1, 2), [0, 1]), ((3, 4, 5), [2, 3, 4])):
        write(table, *batch_ids)
        obsolete_dirs = [Path(path.removeprefix("file:")) for path in table.compact()]
        assert [path.parent.name for path in obsolete_dirs] == [
            f"batch_id={n}" for n in obsolete_ids
        ]
        for path in obsolete_dirs:
            shutil.rmtree(path)
        assert_table_rows(table, table.read(), batch_ids[-1] + 1)
        assert_table_rows(table, table.read(before=batch_ids[-1]), batch_ids[-1])
