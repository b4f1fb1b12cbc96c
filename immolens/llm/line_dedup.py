"""Removal of lines that an earlier document holds in the same order.

A line goes if any earlier document justifies it. Documents are compared only where
they overlap: every document that holds a distinctive run of lines (one long line, or
neighbouring short ones that are as long together) is first aligned with the first
document that has it. What this leaves in place is then taken to the other earlier
holders, eight times as many in each round, until it goes or all of them have been
tried. Documents with the same shared lines count as one holder.

The alignment is a patience diff. It ties the two documents together at lines that
both hold once, in their longest common order, and works outwards and inwards from
there; stretches without such lines get a longest common subsequence. Common blocks then go from the later document. Lines that are common to both
but out of order stay, and so do blocks of a few short lines, which meet by chance.
"""

from __future__ import annotations

import bisect
import functools
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from immolens.llm.words import SMALL_SLICE_BYTES, slices
from immolens.session import materialize

_WORD = r"[^\x20\x09-\x0D]"
#: What tells documents apart and orders them: the id, and for texts with the same id a hash of the text.
_DOC = "struct<doc_id:long,text:long>"
_RUNS = pa.list_(pa.struct([("run", pa.int64()), ("left", pa.list_(pa.int32()))]))
#: Documents whose runs are described at once: as Python objects they take many times the memory of their columns.
DESCRIBED_ROWS = 256


def _doc() -> Column:
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text"))


def _longest_increasing(values: Sequence[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        k = bisect.bisect_left(tops, v)
        before[i] = piles[k - 1] if k else -1
        tops[k:k + 1], piles[k:k + 1] = [v], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def _row_ends(a: Sequence[int], b: Sequence[int]) -> Iterator[int]:
    """Bit sets over ``a``, before and after each item of ``b``: in the first k bits, the zeros
    number the longest common subsequence of ``a[:k]`` with what has been read of ``b``."""
    places: dict[int, int] = {}
    for k, v in enumerate(a):
        places[v] = places.get(v, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    yield row
    for v in b:
        hit = row & places.get(v, 0)
        row = (row + hit | row - hit) & full
        yield row


def common_subsequence(a: Sequence[int], b: Sequence[int], most_bits: int = 1 << 28) -> list[tuple[int, int]]:
    """Index pairs of a longest common subsequence. Its table has a bit for each pair of
    items; where that passes ``most_bits``, ``b`` is halved and ``a`` cut to match."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        if (i_end - i) * (j_end - j) > most_bits and j_end - j > 1:
            half = (j + j_end) // 2
            *_, head = _row_ends(a[i:i_end], b[j:half])
            *_, tail = _row_ends(a[i:i_end][::-1], b[half:j_end][::-1])
            n = i_end - i
            zeros = [np.cumsum(np.array(list(f"{row:0{n}b}"[::-1])) == "0") for row in (head, tail)]
            heads, tails = (np.concatenate([[0], z]) for z in zeros)
            cut = i + int(np.argmax(heads + tails[::-1]))
            todo += [(i, cut, j, half), (cut, i_end, half, j_end)]
            continue
        rows = list(_row_ends(a[i:i_end], b[j:j_end]))
        x, y = i_end - i, j_end - j
        while x and y:
            if a[i + x - 1] == b[j + y - 1]:
                x, y = x - 1, y - 1
                out.append((i + x, j + y))
            elif rows[y] >> x - 1 & 1:  # the last item of a adds nothing
                x -= 1
            else:
                y -= 1
    return sorted(out)


def patience_matches(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Index pairs of equal items of ``a`` and ``b``, rising in both."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {v: k for k, v in enumerate(b[j:j_end], j) if in_b[v] == 1}
        both = [(k, place[v]) for k, v in enumerate(a[i:i_end], i) if in_a[v] == 1 and v in place]
        anchors = [both[k] for k in _longest_increasing([y for _, y in both])]
        if anchors:
            out.extend(anchors)
            borders = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            todo.extend((x + 1, x_end, y + 1, y_end) for (x, y), (x_end, y_end) in zip(borders, borders[1:]))
        else:
            of_a = [k for k in range(i, i_end) if a[k] in in_b]
            of_b = [k for k in range(j, j_end) if b[k] in in_a]
            out.extend((of_a[x], of_b[y]) for x, y in common_subsequence([a[k] for k in of_a], [b[k] for k in of_b]))
    return sorted(out)


def _fields(lines: pa.ListScalar) -> list[np.ndarray]:
    """Columns of a list of structs."""
    return [lines.values.field(k).to_numpy(zero_copy_only=False) for k in range(len(lines.type.value_type))]


def shortest_runs(at: Sequence[int], chars: Sequence[int], min_chars: int) -> list[tuple[int, int]]:
    """Bounds of the shortest runs of neighbouring lines with ``min_chars`` characters, one from every
    line onwards and one backwards. Every line of a larger block is in one of the runs within the block."""
    out = set()
    for k in range(len(at)):
        for step in (1, -1):
            end, total = k, chars[k]
            while total < min_chars and 0 <= end + step < len(at) and at[end + step] == at[end] + step:
                end += step
                total += chars[end]
            if total >= min_chars:
                out.add((min(k, end), max(k, end) + 1))
    return sorted(out)


def described_runs(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Adds to each document's shared lines a hash of their sequence, and their runs (see :func:`shortest_runs`)."""
    for batch in batches:
        for start in range(0, batch.num_rows, DESCRIBED_ROWS):
            part, shapes, runs = batch.slice(start, DESCRIBED_ROWS), [], []
            for held in part["lines"]:
                at, line, chars = (x.tolist() for x in _fields(held))
                shapes.append(hash((*line, *(np.diff(at) == 1).tolist())))
                runs.append([{"run": hash(tuple(line[i:j])), "left": at[i:j]} for i, j in shortest_runs(at, chars, min_chars)])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shapes, pa.int64()), pa.array(runs, _RUNS)],
                                             names=["doc_id", "lines", "shape", "runs"])


def repeated_lines(docs: DataFrame, min_chars: int = 30) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) that an earlier document repeats in order: doc_id (with a
    hash of the text, see ``_DOC``) and lines, the sorted numbers of the lines (from 0, not counting lines without a word).
    A repeated block goes if its lines have ``min_chars`` characters together."""
    each = docs.where("doc_id is not null").select(_doc().alias("doc_id"), F.posexplode(
        F.filter(F.split("text", "\n"), lambda x: x.rlike(_WORD))).alias("at", "text"))
    each = materialize(each.select("doc_id", "at", F.xxhash64("text").alias("line"),
                                   F.least(F.length("text"), F.lit(min_chars)).alias("chars")))
    shared = each.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")

    lines = materialize(each.join(shared.select("line"), "line").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("at", "line", "chars"))).alias("lines")).mapInArrow(
        lambda batches: described_runs(batches, min_chars),
        f"doc_id {_DOC}, lines array<struct<at:int,line:long,chars:int>>, shape long, runs array<struct<run:long,left:array<int>>>"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = []
            for earlier, later in zip(batch["earlier_lines"], batch["lines"]):
                (at_a, a, _), (at_b, b, chars) = _fields(earlier), _fields(later)
                matches = np.array(patience_matches(a.tolist(), b.tolist()), np.int64).reshape(-1, 2)
                i, j = matches.T
                block = np.cumsum(np.append(1, (np.diff(at_a[i]) != 1) | (np.diff(at_b[j]) != 1)))[:len(i)]
                gone.append(at_b[j][np.bincount(block, chars[j])[block] >= min_chars])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(gone, pa.list_(pa.int32()))],
                                             names=["doc_id", "lines"])

    def repeated(pairs: DataFrame) -> DataFrame:
        earlier = lines.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("earlier_lines"))
        found = pairs.distinct().join(lines.select("doc_id", "lines"), "doc_id").join(earlier, "earlier").select("doc_id", "lines", "earlier_lines")
        return materialize(found.mapInArrow(align, f"doc_id {_DOC}, lines array<int>").select(
            "doc_id", F.explode("lines").alias("at")).distinct())

    # Documents of one shape say the same about any other, so the first stands for all of them.
    models = lines.select("doc_id", "shape").join(lines.groupBy("shape").agg(F.min("doc_id").alias("earlier")), "shape")
    runs = lines.join(models.where("earlier = doc_id").select("doc_id"), "doc_id").select("doc_id", F.inline("runs"))
    holders = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    runs = materialize(runs.join(holders.where("first < last").drop("last"), "run").withColumn(
        "turn", F.pmod(F.xxhash64("doc_id", "run"), "n")))
    holders = runs.select("run", F.col("doc_id").alias("earlier"), "turn")
    # What one earlier document leaves is compared with ever more of the others, until none is left.
    still = runs.where("first < doc_id").select("run", "doc_id", "left", "first", "n")
    pairs = models.where("earlier < doc_id").select("doc_id", "earlier").union(still.select("doc_id", "first"))
    found, tried = [repeated(pairs)], 0
    while True:
        gone = found[-1].groupBy("doc_id").agg(F.collect_list("at").alias("gone"))
        still = materialize(still.where(F.col("n") > tried).join(gone, "doc_id", "left").select(
            "run", "doc_id", F.array_except("left", F.coalesce("gone", F.array().cast("array<int>"))).alias("left"), "n").where(
            F.size("left") > 0))
        if still.isEmpty():
            break
        start, tried = tried, max(8 * tried, 8)
        found.append(repeated(still.join(holders.where(F.col("turn").between(start, tried - 1)), "run").where(
            "earlier < doc_id").select("doc_id", "earlier")))
    return functools.reduce(DataFrame.union, found).groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("lines"))


def cut_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the given lines; lines without a word are kept but not counted."""
    out = [pa.array([], pa.string())]
    for part in slices(iter([pa.RecordBatch.from_arrays([texts, gone], names=["text", "gone"])]), limit=SMALL_SLICE_BYTES):
        cut = part["gone"].is_valid()
        left = []
        for text, lines in zip(part["text"].filter(cut), part["gone"].filter(cut)):
            drop, at, kept, words = set(lines.as_py()), 0, [], False
            for line in text.as_py().split("\n"):
                counts = bool(line.strip(" \t\n\x0b\f\r"))
                if not counts or at not in drop:
                    kept.append(line)
                    words |= counts
                at += counts
            left.append("\n".join(kept) if words else "")
        out.append(pc.replace_with_mask(part["text"].cast(pa.string()), cut, pa.array(left, pa.string())))
    return pa.concat_arrays(out)


#: Spark repeats a deterministic function in every filter and column that uses its result, each time with
#: Python workers of its own.
_cut_lines = F.arrow_udf(cut_lines, StringType()).asNondeterministic()


def without_repeated_lines(docs: DataFrame, min_chars: int = 30, count_column: str = "n_lines_removed") -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and how many in ``count_column``.

    All other columns stay as they are, and so does every row: a text whose lines
    are all repeated becomes empty. Rows with a null id or text are left alone, and
    repeated rows are treated alike. Texts with the same id are documents of their own. A line is judged on the input, so the
    first document that holds it always keeps it.
    """
    gone = repeated_lines(docs, min_chars).select(F.col("doc_id").alias("__doc"), F.col("lines").alias("__lines"))
    joined = docs.join(gone.hint("shuffle_hash"), _doc() == F.col("__doc"), "left")
    return joined.select(*(_cut_lines("text", "__lines").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns),
                         F.coalesce(F.size("__lines"), F.lit(0)).cast("long").alias(count_column))


def run_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds in the same order."""
    return without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
