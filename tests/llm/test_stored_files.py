"""Archives and token files: exact round trips."""

from __future__ import annotations

import hashlib
import os
import zipfile

import numpy as np

from clickindex.llm.separator_scan import token_documents
from clickindex.llm.storage import read_range
from clickindex.llm.web_archive import mark_revisits, read_packages, write_packages
from clickindex.llm.zip_directory import list_members


def test_members_are_found_by_the_directory(scratch):
    path = os.path.join(scratch, "a.zip")
    with zipfile.ZipFile(path, "w") as package:
        with package.open("big", "w", force_zip64=True) as member:
            member.write(b"x" * 1000)
        package.writestr("packed", b"y" * 1000, zipfile.ZIP_DEFLATED)
        for i in range(66_000):  # more than the plain directory can count
            package.writestr(f"{i}", b"")
        package.comment = b"a comment"
    members = {m.name: m for m in list_members(path)}
    assert len(members) == 66_002 and not members["packed"].stored
    assert read_range(path, members["big"].start, members["big"].size) == b"x" * 1000


def test_archived_pages_come_back(spark, scratch):
    shared = "<p>é</p>" * 20
    rows = [(3, "http://a.example/ä\n", shared), (1, None, shared), (2, "u", "tiny"), (4, "u", "tiny"), (5, "u", None), (None, "u", shared), (6, "u", "\r\n\r\n" * 40)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    got = read_packages(write_packages(mark_revisits(pages), f"{scratch}/archive")).collect()
    texts = {i: (html or "").encode() for i, _, html in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in got} == {i: (len(t), hashlib.sha256(t).hexdigest()) for i, t in texts.items()}
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == {3: 1, None: 1}
    assert all(bytes(r.payload) == texts[r.page_id] for r in got if r.record_type == "response")
    assert read_packages(write_packages(mark_revisits(pages.limit(0)), f"{scratch}/none")).count() == 0


def test_separators_are_stitched_across_blocks(spark, scratch):
    rng = np.random.default_rng(6)
    files = {"a.bin": rng.integers(0, 4, 500), "b.bin": np.array([9, 9, 1, 9]), "c.bin": np.array([1, 2, 3] * 50), "d.bin": np.array([], int)}
    expected = {}
    for name, ids in files.items():
        ids = np.where(ids == 0, 9, ids).astype(np.uint16)
        ids.tofile(os.path.join(scratch, name))
        ends = [*np.flatnonzero(ids == 9)] + [len(ids)] * bool(len(ids) and ids[-1] != 9)
        starts = [0, *(e + 1 for e in ends[:-1])]
        expected |= {(name, k): (s, e - s) for k, (s, e) in enumerate(zip(starts, ends))}
    got = token_documents(spark, scratch, separator=9, block_tokens=7).collect()
    assert {(r.file, r.number): (r.start, r.n_tokens) for r in got} == expected
