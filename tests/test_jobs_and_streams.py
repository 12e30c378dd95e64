"""File-to-file jobs, restartable streams and incremental batches."""

from __future__ import annotations

import os

import pytest
from clickindex.plans.jobs import run_inverted_index, run_offset_keyed_lines
from clickindex.sources.textfiles import read_corpus, read_lines


def write_bytes(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def read_parts(folder: str) -> list[str]:
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(folder, p), "rb") as f:
            out.extend(f.read().decode().split("\n")[:-1])
    return out


@pytest.fixture()
def corpus_dir(scratch):
    root = os.path.join(scratch, "corpus")
    write_bytes(f"{root}/a.txt", "alpha\nbé\n\nlast".encode())
    write_bytes(f"{root}/sub/b.txt", b"x\r\nyy\r\nz\rw\n")
    write_bytes(f"{root}/bom.txt", b"\xef\xbb\xbfab\ncd\n")
    write_bytes(f"{root}/my file+1%.txt", b"the the")
    write_bytes(f"{root}/_skip", b"hidden words")
    write_bytes(f"{root}/.skip", b"hidden words")
    write_bytes(f"{root}/_temporary/c.txt", b"hidden words")
    write_bytes(f"{root}/_a=b.txt", b"hidden words")
    write_bytes(f"{root}/_d=1/f.txt", b"hidden words")
    return root


def test_offset_keyed_lines_job(spark, corpus_dir, scratch):
    out = os.path.join(scratch, "offsets")
    run_offset_keyed_lines(spark, corpus_dir, out)
    assert read_parts(out) == [
        "0\tab", "0\talpha", "0\tthe the", "0\tx", "3\tyy", "6\tbé", "6\tcd", "7\tz", "9\tw", "10\t", "11\tlast",
    ]
    with pytest.raises(Exception):
        run_offset_keyed_lines(spark, corpus_dir, out)


def test_inverted_index_job_reads_files_and_keeps_names(spark, corpus_dir, scratch):
    out = os.path.join(scratch, "index")
    run_inverted_index(spark, corpus_dir, out)
    lines = read_parts(out)
    assert "the\tmy file+1%.txt my file+1%.txt " in lines
    assert "ab\tbom.txt " in lines
    assert not any(line.startswith("hidden") for line in lines)
    assert [line.split("\t")[0] for line in lines] == sorted((line.split("\t")[0] for line in lines), key=str.encode)


def test_text_sources_skip_hidden_files(spark, corpus_dir):
    names = {r.file_name for r in read_corpus(spark, corpus_dir).collect()}
    assert names == {"a.txt", "b.txt", "bom.txt", "my file+1%.txt"}
    assert read_lines(spark, corpus_dir, corpus_dir).count() == 2 * read_lines(spark, corpus_dir).count()


def test_index_drops_a_mark_only_at_the_start_of_a_file(spark, scratch):
    root = os.path.join(scratch, "marks")
    write_bytes(f"{root}/a.txt", b"\xef\xbb\xbfone\n\xef\xbb\xbftwo\n")
    run_inverted_index(spark, root, os.path.join(scratch, "marks-index"))
    assert read_parts(os.path.join(scratch, "marks-index")) == ["one\ta.txt ", "\ufefftwo\ta.txt "]


LOG_SCHEMA = "log string, seq bigint, log_file string, ingested_at timestamp, line string"


def land(spark, folder: str, k: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival={k:06d}")


def imp_row(seq, iid, ref, ad, at):
    return ("impression_log", seq, "f1", at, '{"impressionId":"%s","referrer":"%s","adId":"%s"}' % (iid, ref, ad))


def click_row(seq, iid, at):
    return ("click_log", seq, "f2", at, '{"impressionId":"%s"}' % iid)


def _imp_ts(seq, iid, ref, ad, at, ts_ms):
    return ("impression_log", seq, "f1", at, '{"impressionId":"%s","ts":%d,"referrer":"%s","adId":"%s"}' % (iid, ts_ms, ref, ad))


def _click_ts(seq, iid, at, ts_ms):
    return ("click_log", seq, "f2", at, '{"impressionId":"%s","ts":%d}' % (iid, ts_ms))


def test_read_lines_with_offset_keeps_file_and_byte_offsets(spark, corpus_dir):
    from clickindex.sources.textfiles import read_lines_with_offset

    rows = {(r.path.rsplit("/", 1)[-1], r.byte_offset, r.line) for r in read_lines_with_offset(spark, corpus_dir).collect()}
    assert ("a.txt", 6, "bé") in rows and ("a.txt", 10, "") in rows and ("a.txt", 11, "last") in rows
    assert ("b.txt", 7, "z") in rows and ("b.txt", 9, "w") in rows
    assert ("bom.txt", 0, "ab") in rows and ("bom.txt", 6, "cd") in rows
    assert ("my file+1%.txt", 0, "the the") in rows
    assert not any(name.startswith(("_", ".")) or name == "c.txt" for name, _, _ in rows)
