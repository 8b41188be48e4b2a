"""Passages repeated anywhere in the corpus, by a depth-limited radix sort of suffixes.

A suffix matters only through its first ``width`` bytes: suffixes equal that
far are a repeated window. Sorting one suffix per byte would move the corpus a
hundred times over, so the sort goes from the most significant digit down and
drops what is settled after each pass:

1. The first digit is a ``GRAM``-byte string at start points that the text
   itself selects (local minima of a rolling hash). Every window holds such a
   start, and equal windows hold it at the same place, so a start whose string
   is unique settles all windows around it as unique.
2. The second digit is all that the windows around the start can cover. Where
   it is equal too, every window but the earliest start's repeats.
3. Only starts that agree in the first digit and differ in the second, at the
   edges of repeated passages, have their single windows sorted to full depth.

In each pass equal groups are ordered by document and place, so the earliest
of each stays. Repeats within one batch of documents are settled before the
shuffle, which leaves a very common passage one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.staging import documents, with_row
from ledgerlake.sources.tables import materialize

WIDTH = 100
GRAM = 50
CHUNK = 1 << 19
MIX = np.uint64(0x9E3779B97F4A7C15)
BASES = (0x5851F42D4C957F2D, 0x2545F4914F6CDD1D)
ORDER = ("doc_id", "row", "low")
NO_ID = (1 << 63) - 1  # rows without an id come last
FOUND = "one long, two long, doc_id long, row long, low long, size long, repeat boolean"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Rolling:
    """Hashes of any byte range of a buffer, from one prefix sum."""

    def __init__(self, size: int, base: int):
        self.power = np.cumprod(np.full(size + 1, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))
        self.inverse = np.cumprod(np.full(size + 1, pow(base, -1, 1 << 64), np.uint64)) * np.uint64(base)
        self.letters = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))

    def read(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.power[:len(data)], out=self.sums[1:])

    def of(self, low: np.ndarray | slice, high: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[high] - self.sums[low]) * self.inverse[low])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _minima(grams: np.ndarray, width: int) -> np.ndarray:
    """Places of the values that are the least of some run of ``width``."""
    if len(grams) < width:
        return np.zeros(0, np.int64)
    least = _sliding(grams, width, np.minimum)
    around = np.pad(least, width - 1)  # zeros never exceed a run's least value
    return np.flatnonzero(_sliding(around, width, np.maximum) == grams)


def _chunks(ends: np.ndarray, halo: int) -> Iterator[tuple[int, int, int, int]]:
    """(from, to, read from, read to) over a buffer, whatever the length of its texts."""
    size = int(ends[-1]) if len(ends) else 0
    for low in range(0, size, CHUNK):
        high = min(low + CHUNK, size)
        yield low, high, max(0, low - halo), min(size, high + halo)


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each value starts and the last ends."""
    starts = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def _settled(batch: pa.RecordBatch, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Records of a batch's suffixes; of an equal group all but the earliest are repeats.

    Repeats need not meet any other suffix, so those that touch are joined into
    one record and dealt out evenly.
    """
    text = columns["text"]
    doc = {k: batch[k].to_numpy()[text] for k in ("doc_id", "row")}
    columns = {"one": columns["one"].view(np.int64), "two": columns["two"].view(np.int64)} | doc | {
        k: columns[k] for k in ("low", "high", "text")
    }
    order = np.lexsort([columns[k] for k in (*reversed(ORDER), "two", "one")])
    repeat = np.zeros(len(order), bool)
    one, two = columns["one"][order], columns["two"][order]
    repeat[order[1:]] = (one[1:] == one[:-1]) & (two[1:] == two[:-1])
    open_ = {k: v[~repeat] for k, v in columns.items()}
    shut = {k: v[repeat] for k, v in columns.items()}  # still in the order of text and place
    starts = np.ones(len(shut["low"]), bool)
    starts[1:] = (shut["text"][1:] != shut["text"][:-1]) | (shut["low"][1:] > shut["high"][:-1])
    first = np.flatnonzero(starts)
    high = np.maximum.reduceat(shut["high"], first) if len(first) else first
    shut = {k: v[first] for k, v in shut.items()} | {"high": high}
    shut["one"] = _mixed((shut["row"] << 20 ^ shut["low"]).view(np.uint64)).view(np.int64)
    joined = {k: np.concatenate((open_[k], shut[k])) for k in columns if k != "text"}
    joined["size"] = joined.pop("high") - joined["low"]
    return pa.RecordBatch.from_pydict(joined | {"repeat": np.arange(len(joined["low"])) >= len(open_["low"])})


def _first_digits(batches: Iterator[pa.RecordBatch], width: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The selected starts: ``one`` is the first digit, ``two`` the range its windows cover."""
    run = width - gram + 1
    halo = 2 * width
    hashes = Rolling(CHUNK + 2 * halo, BASES[0])
    for batch in batches:
        data, starts = _buffer(batch["body"])
        found: dict[str, list] = {k: [] for k in ("one", "two", "text", "low", "high")}
        for low, high, start, end in _chunks(starts, halo):
            hashes.read(data[start:end])
            if end - start < width:
                continue
            grams = hashes.of(slice(0, end - start + 1 - gram), slice(gram, end - start + 1))
            at = _minima(grams, run) + start
            at = at[(at >= low) & (at < high)]
            text = np.searchsorted(starts, at, "right") - 1
            left = np.maximum(starts[text], at - run + 1)
            right = np.minimum(starts[text + 1], at + width)
            inside = (at + gram <= starts[text + 1]) & (right - left >= width)
            at, text, left, right = (x[inside] for x in (at, text, left, right))
            shape = ((at - left) * (2 * width) + right - at).astype(np.uint64)
            for k, v in (
                ("one", grams[at - start]), ("text", text),
                ("two", _mixed(hashes.of(left - start, right - start) + shape * MIX)),
                ("low", left - starts[text]), ("high", right - starts[text]),
            ):
                found[k].append(v)
        if found["low"]:
            yield _settled(batch, {k: np.concatenate(v) for k, v in found.items()})


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Every single window around the starts in ``edges``, to full depth."""
    hashes = [Rolling(CHUNK + width, b) for b in BASES]
    for batch in batches:
        data, starts = _buffer(batch["body"])
        edges = batch["edges"]
        count = np.diff(np.frombuffer(edges.buffers()[1], np.int32)[edges.offset:edges.offset + len(edges) + 1])
        pairs = edges.flatten()
        low, high = (pairs.field(i).to_numpy() + np.repeat(starts[:-1], count) for i in (0, 1))
        ends = np.zeros(len(data) + 1, np.int64)  # which bytes start a window
        np.add.at(ends, low, 1)
        np.add.at(ends, high - width + 1, -1)
        at = np.flatnonzero(np.cumsum(ends) > 0)
        keys: list[list[np.ndarray]] = [[], []]
        for first, last, _, end in _chunks(starts, width):
            here = at[slice(*np.searchsorted(at, (first, last)))] - first
            for h, key in zip(hashes, keys, strict=True):
                h.read(data[first:end])
                key.append(h.of(here, here + width))
        if len(at):
            text = np.searchsorted(starts, at, "right") - 1
            at = at - starts[text]
            yield _settled(batch, {
                "one": np.concatenate(keys[0]), "two": np.concatenate(keys[1]),
                "text": text, "low": at, "high": at + width,
            })


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated ranges out of each text."""
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept")}
        for body, spans in zip(batch["body"], batch["spans"], strict=True):
            body, kept, removed, end, count = body.as_py(), [], 0, 0, 0
            for low, high in sorted((s["low"], s["high"]) for s in spans.as_py() or []):
                if low > end or not count:
                    kept.append(body[end:low])
                    count, end = count + 1, low
                removed += max(0, high - end)
                end = max(end, high)
            kept.append(body[end:])
            for k, v in zip(out, (len(body), removed, count, b"".join(kept)), strict=True):
                out[k].append(v)
        columns = {k: batch[k] for k in ("row", "doc_id")} | {k: pa.array(out[k], pa.int64()) for k in ("n_bytes", "n_removed", "n_spans")}
        yield pa.RecordBatch.from_pydict(columns | {"kept": pa.array(out["kept"], pa.binary())})


def without_repeats(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Remove each byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document of smaller doc_id, or before in the same one;
    overlaps count, and strings are judged on the input. Returns a row per row
    of ``docs``: row, doc_id, n_bytes, n_removed, n_spans (runs removed) and
    kept, the remaining UTF-8 bytes. A null text is empty. Rows that share an
    id follow each other as stored, and rows without one come last.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("body")
    texts = with_row(docs.select(F.col("doc_id").cast("long"), body))
    doc_id = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")
    starts = texts.select("row", doc_id, "body").mapInArrow(partial(_first_digits, width=width, gram=gram), FOUND)
    alike = Window.partitionBy("one")
    before = F.lag("two").over(alike.orderBy("two", *ORDER))
    passed = materialize(
        starts.withColumns({
            "edge": F.min("two").over(alike) != F.max("two").over(alike),
            "again": F.coalesce(before == F.col("two"), F.lit(False)),
        }).select("row", "low", (F.col("low") + F.col("size")).alias("high"), "edge", (F.col("repeat") | F.col("again")).alias("repeat"))
        .where("repeat or edge").drop("edge"),
        "starts",
    )
    bodies = texts.repartition("row")
    edges = passed.where("not repeat").groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("edges"))
    windows = bodies.join(edges, "row").select("row", doc_id, "body", "edges").mapInArrow(partial(_windows, width=width), FOUND)
    place = F.row_number().over(Window.partitionBy("one", "two").orderBy(*ORDER))
    late = materialize(
        windows.withColumn("place", place).where("repeat or place > 1")
        .select("row", "low", (F.col("low") + F.col("size")).alias("high")),
        "windows",
    )
    spans = passed.where("repeat").select("row", "low", "high").unionByName(late).groupBy("row").agg(
        F.collect_list(F.struct("low", "high")).alias("spans")
    )
    return bodies.join(spans, "row", "left").select("row", "doc_id", "body", "spans").mapInArrow(
        _cut, "row long, doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
