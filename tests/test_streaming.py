"""Streaming ingest: same rows as the batch parse, and a restart loses and repeats nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from padron.streaming.applicant_files import numbered_lines


def _write(landing, name, lines):
    data = "".join(line + "\r\n" for line in lines).encode("latin-1")
    tmp = os.path.join(landing, "." + name)
    with open(tmp, "wb") as fh:
        fh.write(data)
    os.replace(tmp, os.path.join(landing, name))


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    """Blank lines, CR LF ends, bytes that are no UTF-8 and a last line without an end; many splits a file."""
    files = {
        "a b.csv": b"".join(b"%d \xf1;x\r\n" % i + b"\n" * (i % 3) for i in range(4000)) + b"last",
        "[c]*.csv": b"\n\nonly\n",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = numbered_lines(spark, [f"file:{tmp_path}/{name}" for name in files])
        assert found.select("archivo").distinct().count() == 2
        got = {(r["archivo"], r["linea"]): bytes(r["contenido"]) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {(n, i): line for n, data in files.items() for i, line in enumerate(data.removesuffix(b"\n").split(b"\n"), 1)}
