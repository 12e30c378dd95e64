"""Remove passages that repeat in several documents, by suffix arrays of shards of shared text.

A passage is any string of ``length`` bytes. Every one holds a gram whose hash is
the least among its grams; this key depends on the passage alone, so equal passages
have equal keys wherever they stand. Neighbouring passages with the same gram form
one stretch of text. Stretches are dealt out by key: of equal ones only the first
document's is kept in mind, and only where different stretches share a key are
their texts gathered in shards. A suffix array of each shard, made by induced
sorting, and its common prefixes then show which passages are equal.

A passage is removed from every document but those with its smallest id. Texts are
UTF-8 bytes, and what is left of one need not be valid UTF-8. Null texts count as
empty. Rows with the same id count as one document here: they remove nothing from
each other. Null ids count as greater than all others and as equal. Documents
shorter than a passage stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.llm.storage import free_shuffles
from clickindex.llm.suffix_array import shared_prefixes, suffix_array
from clickindex.llm.words import mix, text_bytes, text_slices
from clickindex.session import fresh_work_dir, send_little_text
from clickindex.sources.tables import read_table

LENGTH = 50
#: Grams of one passage.
GRAMS = 35
#: Text bytes of the documents that are looked at together.
BLOCK_BYTES = 1 << 22
#: Passages of one text that are hashed at once.
PIECE = 1 << 21
#: Bytes of shared text in one suffix array.
SHARD_BYTES = 1 << 20
#: Most stretches with one key that go to a suffix array; passages of more frequent keys are grouped by their text.
MOST_STRETCHES = 1 << 14
_LAST = np.int64(2**63 - 1)
_PLACE = np.uint64((1 << 24) - 1)


class Stretches(NamedTuple):
    """Runs of passages with the same gram: their row, first and last start, gram, and the hashes of gram and text."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray
    key: np.ndarray
    text: np.ndarray


def _words_of(raw: np.ndarray, room: int) -> np.ndarray:
    """The eight bytes from each place on as one number, with ``room`` more places at the end."""
    padded = np.concatenate([raw, np.zeros(room + 8, np.uint8)])
    return np.ndarray(len(raw) + room, np.uint64, padded.data, 0, (1,))


def _piece_stretches(raw: np.ndarray, bounds: np.ndarray, start: int, stop: int, length: int) -> Stretches:
    """The stretches of all passages that start in ``start:stop``."""
    text = raw[start : stop + length - 1]
    words = _words_of(text, length + GRAMS + 8)
    gram = length - GRAMS + 1
    hashes = np.zeros(len(text), np.uint64)
    for at in [*range(0, gram - 8, 8), gram - 8]:
        hashes = mix(hashes + words[at : at + len(text)] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(at))
    least, reach = (hashes & ~_PLACE) | np.arange(len(text), dtype=np.uint64), 1
    while 2 * reach <= GRAMS:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if rest := GRAMS - reach:
        least = np.minimum(least[:-rest], least[rest:])
    row_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[start:stop]
    starts = np.flatnonzero(np.arange(start, stop) + length <= bounds[row_of + 1])
    if not len(starts):
        return Stretches(*[np.zeros(0, np.int64)] * 4, *[np.zeros(0, np.uint64)] * 2)
    grams = (least[starts] & _PLACE).astype(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    first, last, grams = starts[heads], starts[np.append(heads[1:], len(starts)) - 1], grams[heads]
    sizes = last - first + length
    key = hashes[grams]
    found = mix(key + mix((grams - first).astype(np.uint64) * np.uint64(256) + sizes.astype(np.uint64)))
    for at in range(0, length + GRAMS, 8):
        left = np.clip(sizes - at, 0, 8).astype(np.uint64) * np.uint64(8)
        mask = np.where(left == 64, ~np.uint64(0), (np.uint64(1) << (left & np.uint64(63))) - np.uint64(1))
        found = mix(found + (words[first + at] & mask) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(at))
    return Stretches(row_of[first], first + start, last + start, grams + start, key, found)


def find_stretches(texts: pa.Array, length: int = LENGTH) -> Stretches:
    """The stretches of all texts; places count from the start of the first one.

    A text is cut at the same places in any company, so equal texts give equal stretches.
    """
    parts, bytes_before = [], 0
    for at, to in text_slices(texts, PIECE):
        raw, bounds = text_bytes(texts.slice(at, to - at))
        for start in range(0, len(raw), PIECE):
            part = _piece_stretches(raw, bounds, start, min(start + PIECE, len(raw)), length)
            places = [p + bytes_before for p in (part.first, part.last, part.gram)]
            parts.append(Stretches(part.row + at, *places, part.key, part.text))
        bytes_before += len(raw)
    if not parts:
        return Stretches(*[np.zeros(0, np.int64)] * 4, *[np.zeros(0, np.uint64)] * 2)
    return Stretches(*map(np.concatenate, zip(*parts)))


def _doc_ids(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Ids as numbers, nulls as the greatest one."""
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    return ids.fill_null(int(_LAST)).to_numpy(zero_copy_only=False)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the row before in any column."""
    differ = np.zeros(max(0, len(columns[0]) - 1), bool)
    for column in columns:
        differ |= column[1:] != column[:-1]
    return np.flatnonzero(np.concatenate([[True], differ])) if len(columns[0]) else np.zeros(0, np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of documents with about ``BLOCK_BYTES`` of text; a row counts as 16 bytes more."""
    base, used = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        before = used + text_bytes(batch.column(1))[1] + 16 * np.arange(len(batch) + 1)
        used = int(before[-1])
        block = pa.array(base + before[:-1] // BLOCK_BYTES, pa.int64())
        yield pa.RecordBatch.from_arrays([block, *batch.columns], names=["block", "doc_id", "text"])


def _list(length: int):
    def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of each block, equal ones once, with the smallest document that holds them."""
        for batch in batches:
            heads = _runs(batch.column(0).to_numpy())
            for at, to in zip(heads, np.append(heads[1:], len(batch))):
                part = batch.slice(at, to - at)
                found = find_stretches(part.column(2), length)
                doc = _doc_ids(part.column(1))[found.row]
                order = np.lexsort((doc, found.text))
                order = np.sort(order[_runs(found.text[order])])  # by document, which packs well
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array(found.key[order].view(np.int64)),
                        "stretch": pa.array(found.text[order].view(np.int64)),
                        "block": pa.array(np.full(len(order), part.column(0)[0].as_py(), np.int64)),
                        "doc": pa.array(doc[order]),
                    }
                )

    return list_stretches


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through stretches sorted by key, text and document.

    Emits those that an earlier document holds, and, to be asked for by key, the
    first ones of every key that several documents hold in different stretches. Of
    a key only the first rows of a stretch, or those of one document, are kept in memory.
    """
    names = ["key", "stretch", "block", "doc"]
    kept, several = [np.zeros(0, np.int64)] * 4, False
    for batch in batches:
        n_old = len(kept[0])
        key, stretch, block, doc = (np.concatenate([old, batch.column(n).to_numpy()]) for old, n in zip(kept, names))
        if not len(key):
            continue
        key_heads, heads = _runs(key), _runs(key, stretch)
        group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(key))))
        key_of_group = np.searchsorted(key_heads, heads, side="right") - 1
        many = np.bincount(key_of_group) > 1
        many &= np.minimum.reduceat(doc, key_heads) < np.maximum.reduceat(doc, key_heads)
        asked_before = several and n_old > 0
        many[0] |= asked_before
        first = doc[heads][group]
        leads = doc == first
        fresh = np.arange(len(key)) >= n_old
        ask = leads & many[key_of_group[group]] & (fresh | (not asked_before))
        out = np.flatnonzero(ask | (~leads & fresh))
        yield pa.RecordBatch.from_pydict(
            {
                "key": pa.array(key[out], mask=~ask[out]), "stretch": pa.array(stretch[out]), "block": pa.array(block[out]),
                "doc": pa.array(first[out]), "ask": pa.array(ask[out]),
            }
        )
        last = leads & ((group == group[-1]) if many[-1] else (np.arange(len(key)) >= key_heads[-1]))
        kept, several = [c[last] for c in (key, stretch, block, doc)], bool(many[-1])


def _cut_out(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings of ``raw`` as an Arrow array."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = raw[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _fetch(length: int):
    def fetch(docs: pa.Table, asked: pa.Table) -> pa.Table:
        """The texts of the stretches of a block that are asked for."""
        asked = asked.sort_by("stretch")
        wanted = asked["stretch"].to_numpy().view(np.uint64)
        wanted, asked = np.sort(wanted), asked.take(pa.array(np.argsort(wanted, kind="stable")))
        texts = docs["text"].combine_chunks() if len(docs) else pa.array([], pa.string())
        found = find_stretches(texts, length)
        heads = np.unique(found.text, return_index=True)
        at = np.searchsorted(heads[0], wanted)
        at = np.minimum(at, max(0, len(heads[0]) - 1))
        known = heads[0][at] == wanted if len(heads[0]) else np.zeros(len(wanted), bool)
        asked, place = asked.filter(pa.array(known)), heads[1][at[known]] if len(heads[0]) else np.zeros(0, np.int64)
        raw, _ = text_bytes(texts)
        pieces = _cut_out(raw, found.first[place], found.last[place] - found.first[place] + length)
        return asked.select(["key", "stretch", "block", "doc", "busy"]).append_column("text", pieces)

    return fetch


def _match(length: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Go through stretches sorted by key and compare those of one shard; a key's stretches stay together."""
        rest, size = [], 0
        for batch in batches:
            rest.append(batch)
            size += batch.column("text").nbytes
            if size >= SHARD_BYTES:
                table = pa.Table.from_batches(rest)
                cut = int(_runs(table["key"].to_numpy())[-1])
                if cut:
                    yield from compare(table.slice(0, cut))
                    rest = table.slice(cut).to_batches()
                    size = sum(b.column("text").nbytes * len(b) // max(1, len(table)) for b in rest)
        if rest:
            yield from compare(pa.Table.from_batches(rest))

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        texts, doc = table["text"].combine_chunks().cast(pa.large_binary()), table["doc"].to_numpy()
        if not len(texts):
            return
        bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        raw = np.frombuffer(texts.buffers()[2], np.uint8, int(bounds[-1] - bounds[0]), int(bounds[0]))
        starts, sizes = bounds[:-1] - bounds[0], np.diff(bounds)
        owner = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(raw)) - starts[owner]
        holder = np.where(place + length <= sizes[owner], doc[owner], _LAST)
        order = suffix_array(raw)
        heads = np.flatnonzero(shared_prefixes(raw, order, length)[order] < length)
        earliest = np.empty(len(raw), np.int64)
        earliest[order] = np.repeat(np.minimum.reduceat(holder[order], heads), np.diff(np.append(heads, len(raw))))
        again = np.flatnonzero((place + length <= sizes[owner]) & (earliest < holder))
        marks = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(marks, owner[again], np.int64(1) << place[again])
        out = pa.Table.from_arrays([table["block"], table["stretch"], table["doc"], pa.chunked_array([marks])], ["block", "stretch", "doc", "marks"])
        yield from out.filter(pa.array(marks != 0)).to_batches()

    return match


def _single(length: int):
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every passage of the stretches as a row of its own."""
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = [(row, at) for row, text in enumerate(texts) for at in range(len(text) - length + 1)]
            owner = pa.array([row for row, _ in rows], pa.int64())
            columns = [batch.column(name).take(owner) for name in ("block", "stretch", "doc")]
            passages = pa.array([texts[row][at : at + length] for row, at in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([at for _, at in rows], pa.int32()), passages], names=["block", "stretch", "doc", "place", "passage"])

    return single


def _remove(length: int):
    def remove(docs: pa.Table, marks: pa.Table) -> pa.Table:
        """The documents of a block with the spans to remove, and the bytes that stay."""
        texts = docs["text"].combine_chunks() if len(docs) else pa.array([], pa.string())
        found = find_stretches(texts, length)
        doc = _doc_ids(docs["doc_id"])[found.row]
        order = np.lexsort((doc, found.text))
        heads = _runs(found.text[order])
        first = np.empty(len(order), np.int64)
        first[order] = np.repeat(doc[order][heads], np.diff(np.append(heads, len(order))))
        partly = np.zeros(len(order), np.int64)
        if len(marks) and len(order):
            known = marks["stretch"].to_numpy().view(np.uint64)
            by_text = np.argsort(known)
            known = known[by_text]
            heads = _runs(known)
            earliest = np.minimum.reduceat(marks["doc"].to_numpy()[by_text], heads)
            parts = np.bitwise_or.reduceat(marks["marks"].to_numpy()[by_text], heads)
            at = np.minimum(np.searchsorted(known[heads], found.text), len(heads) - 1)
            listed = known[heads][at] == found.text
            first = np.where(listed, np.minimum(first, earliest[at]), first)
            partly = np.where(listed & (doc == earliest[at]), parts[at], 0)
        raw, bounds = text_bytes(texts)
        change = np.zeros(len(raw) + 1, np.int32)
        whole = doc > first
        np.add.at(change, found.first[whole], 1)
        np.add.at(change, found.last[whole] + length, -1)
        some = np.flatnonzero(~whole & (partly != 0))
        which, place = np.nonzero(partly[some][:, None] >> np.arange(GRAMS) & 1)
        np.add.at(change, found.first[some][which] + place, 1)
        np.add.at(change, found.first[some][which] + place + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        row_starts = np.zeros(len(raw) + 1, bool)
        row_starts[bounds] = True
        begins = np.flatnonzero(gone & (row_starts[:-1] | ~np.concatenate([[False], gone[:-1]])))
        ends = np.flatnonzero(gone & (row_starts[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
        per_row = np.searchsorted(begins, bounds)
        shift = np.repeat(bounds[:-1], np.diff(per_row))
        spans = pa.StructArray.from_arrays([pa.array(begins - shift, pa.int64()), pa.array(ends - shift, pa.int64())], names=["start", "end"])
        left = np.concatenate([[0], np.cumsum(~gone)])[bounds]
        kept = pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw[~gone]))]
        )
        lists = pa.ListArray.from_arrays(pa.array(per_row.astype(np.int32)), spans)
        return pa.table({"doc_id": docs["doc_id"], "n_bytes": pa.array(np.diff(bounds)), "spans": lists, "kept": kept.cast(pa.binary())})

    return remove


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (byte places) and the ``kept`` bytes of every row.

    ``length`` is that of a passage in bytes, at least 42.
    """
    if length < GRAMS + 7:
        raise ValueError(f"a passage needs at least {GRAMS + 7} bytes")
    spark = docs.sparkSession
    send_little_text(spark)
    folder = fresh_work_dir(spark, "passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        del df
        free_shuffles(spark)
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    blocks = stored(source.mapInArrow(_blocks, "block bigint, doc_id bigint, text string"), "blocks")
    listed = blocks.mapInArrow(_list(length), "key bigint, stretch bigint, block bigint, doc bigint")
    in_order = listed.repartition("key").sortWithinPartitions("key", "stretch", "doc")
    compared = stored(in_order.mapInArrow(_compare, "key bigint, stretch bigint, block bigint, doc bigint, ask boolean"), "compared")

    asked = compared.where("ask").drop("ask")
    busy = asked.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > MOST_STRETCHES).select("key", F.lit(True).alias("busy"))
    asked = asked.join(busy, "key", "left").withColumn("busy", F.coalesce("busy", F.lit(False)))
    kind = "key bigint, stretch bigint, block bigint, doc bigint, busy boolean, text binary"
    texts = stored(blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(_fetch(length), kind), "texts")

    kind = "block bigint, stretch bigint, doc bigint, marks bigint"
    in_order = texts.where("not busy").select("key", "stretch", "block", "doc", "text").repartition("key").sortWithinPartitions("key")
    parts = in_order.mapInArrow(_match(length), kind)
    singles = texts.where("busy").mapInArrow(_single(length), "block bigint, stretch bigint, doc bigint, place int, passage binary")
    earliest = singles.groupBy("passage").agg(F.min("doc").alias("earliest"))
    again = singles.join(earliest, "passage").where("earliest < doc")
    busy_parts = again.groupBy("block", "stretch", "doc").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("marks"))
    whole = compared.where("not ask").select("block", "stretch", "doc", F.lit(0).cast("bigint").alias("marks"))
    marks = whole.unionByName(parts).unionByName(busy_parts)
    return blocks.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        _remove(length), "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how much of it repeats earlier ones, and a digest of what is left."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
