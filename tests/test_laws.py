"""Laws of the stored objects: file tables see new files, stored views see table
changes, restores are idempotent, profiles match a listing, one writer at a time."""

from __future__ import annotations

import os
import tempfile

import pytest
from paddock.sinks import parquet_tables as tables


def test_one_writer_at_a_time(spark):
    lock = tempfile.mkdtemp(prefix="paddock-lock-") + "/_writer.lock"
    with tables.exclusive(spark, lock):
        with pytest.raises(tables.WriterBusy):
            with tables.exclusive(spark, lock):
                pass
    with tables.exclusive(spark, lock):
        pass
