"""Lines and offsets of files that are read in pieces or splits, against a scan of the whole text."""

from __future__ import annotations

import os
import random
import re

import pytest

from clickindex.operators import corpus as C
from clickindex.operators.pieces import lines_of_pieces
from clickindex.sources.textfiles import read_corpus, read_lines, read_lines_with_offset

MARK = "﻿"


def scanned(text: str) -> list[tuple[int, str]]:
    """Byte offset and text of each line."""
    if text == MARK:
        return []
    out, at = [], 0
    for found in re.finditer(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", text):
        line = re.sub(r"(?:\r\n|\r|\n)$", "", found[0])
        out.append((at, line.removeprefix(MARK) if at == 0 else line))
        at += len(found[0].encode())
    return out


def made_up_files(seed: int) -> dict[str, str]:
    rng = random.Random(seed)
    parts = ["a", "é", "\n", "\r", "\r\n", "xyz", MARK, ""]
    files = {f"f{i}": rng.choice(["", MARK]) + "".join(rng.choices(parts, k=rng.randint(0, 60))) for i in range(60)}
    return files | {"mark": MARK, "empty": ""}


@pytest.mark.parametrize("run", [1 << 12, 100])
def test_lines_do_not_depend_on_the_cuts(spark, run):
    files, rng = made_up_files(1), random.Random(run)
    pieces = []
    for name, text in files.items():
        at = 0
        while at < len(text) or rng.random() < 0.3:
            size = rng.randint(0, 6)
            pieces.append((name, text[at : at + size]))
            at += size
    numbers = sorted(rng.sample(range(20_000), len(pieces)))
    rows = [(name, number, text) for number, (name, text) in zip(numbers, pieces)]
    table = spark.createDataFrame(rows, "file string, piece_id long, text string").repartition(4)
    got = lines_of_pieces(table, run).select("file", "byte_offset", "line").collect()
    assert sorted(map(tuple, got)) == sorted((name, at, line) for name, text in files.items() for at, line in scanned(text))


def test_files_read_in_many_splits_keep_their_offsets(spark, scratch):
    expected = []
    for i, (name, text) in enumerate(made_up_files(2).items()):
        path = os.path.join(scratch, f"{name} +é%.txt" if i % 2 else name)
        with open(path, "wb") as file:
            file.write(text.encode())
        expected += [(path, at, line) for at, line in scanned(text)]
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, ("37", "0")):
            spark.conf.set(name, value)
        lines = read_lines_with_offset(spark, scratch)
        assert read_lines(spark, scratch).rdd.getNumPartitions() > 60
        got = sorted((re.sub("^file:/+", "/", r.path), r.byte_offset, r.line) for r in lines.collect())
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert got == sorted(expected)


def test_relative_paths_read_the_same_files(spark, scratch):
    folder = os.path.join(scratch, "_project", "data")
    os.makedirs(os.path.join(folder, "_hidden"))
    for name in ("one", "_hidden/two", "_a=b", ".data"):
        with open(os.path.join(folder, name), "w") as file:
            file.write("line\n")
    relative = os.path.relpath(folder, spark._jvm.java.lang.System.getProperty("user.dir"))
    for path in (folder, relative, os.path.join(folder, "one")):
        assert read_lines(spark, path).count() == 1
        assert [r.file_name for r in read_corpus(spark, path).collect()] == ["one"]


@pytest.mark.parametrize("scan", [C.file_lines, C.token_positions, C.file_profiles])
def test_scans_are_handed_little_text_at_once(spark, scan):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "64MB")
    try:
        files = spark.range(0, 40, 1, 1).selectExpr("string(id) as path", "repeat('made up ', 65536) as content")
        assert scan(files).select("path").distinct().count() == 40
        sizes = files.mapInArrow(lambda batches: (type(b).from_pydict({"n": [b.nbytes]}) for b in batches), "n bigint")
        assert sizes.agg({"n": "max"}).first()[0] < 2 * C.SCAN_BYTES
    finally:
        spark.conf.set(name, before)
