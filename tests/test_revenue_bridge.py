"""The stored revenue bridge: signs, months that only one input knows, its laws, and replacing it as a whole."""

from __future__ import annotations

import datetime as dt

import pytest
from recurra.sources.stored import read_stored, replace_stored


def month(m):
    return dt.date(2024, m, 1)


def test_stored_table_is_replaced_as_a_whole(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_stored(spark, folder)
    old = replace_stored(spark.range(3), folder)
    # Stopped while writing: the unpublished version is never read.
    spark.range(9).write.parquet(f"{folder}/versions/unfinished")
    assert read_stored(spark, folder).count() == 3
    assert replace_stored(old.where("id > 0"), folder).count() == 2
    assert old.count() == 3 and read_stored(spark, folder).count() == 2
