"""Near duplicates by the Jaccard similarity of their word n-grams, found with prefix trees.

A prefix tree holds the n-gram sets of a group of documents, each as a sorted path
with the n-grams that most of the group shares first. One walk compares a set with
all of them: common beginnings are counted once, and a branch is left as soon as
what remains of both sets can't reach the similarity any more, or when everything
below it is linked with the set already.

To spread the trees over a cluster, documents meet only where they can be similar.
Two similar sets differ in few n-grams. If all n-grams are dealt into one part more
than that number, the two sets agree fully on at least one part. So a document
joins one group for each part, under the hash of its n-grams there, and no similar
pair is missed. Groups of one are dropped before any tree is built.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm.components import connected_components
from immolens.llm.words import SMALL_SLICE_BYTES, SPACED, gram_hashes, gram_starts, grouped, list_column, mix, ranges, slices, split_words
from immolens.session import materialize

#: N-grams in one prefix tree; larger groups are compared block by block.
TREE_GRAMS = 4_000_000

_U64 = np.uint64


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles, one text after the other, and
    their numbers. A text with fewer words is one shingle, one without words has none."""
    words = split_words(texts, SPACED, lower=True)
    hashes, counts = words.hashes(), words.counts
    starts = gram_starts(words, size)
    grams, doc = gram_hashes(hashes, size)[starts], words.text_of_word()[starts]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [gram_hashes(hashes[words.first[d]:words.first[d + 1]], int(counts[d]))[0] for d in short]
    grams, doc = np.concatenate([grams, np.array(whole, _U64)]), np.concatenate([doc, short])
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    return grams[new], np.bincount(doc[new], minlength=len(texts))


@functools.lru_cache
def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper bounds of classes of set sizes, and into how many parts each class deals its n-grams.

    Sets a and b with a similarity of ``percent`` differ in at most
    (a + b) * (100 - percent) / (100 + percent) n-grams, and their classes are the
    same or neighbours.
    """
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 100 // percent + 1, bounds[-1] * 14 // 10))
    tops = np.array(bounds)
    differ = 2 * tops * (100 - percent) // (100 + percent)
    return tops, np.where(differ > 0, differ + differ // 8 + 3, 1)


def signatures(grams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each part of every set, and the set that it belongs to. The lowest 7 bits are the size class.

    A set takes part in its own class and, if a larger set there can be similar, in
    the next one. Sets that can be similar only when equal have no signatures.

    Parts with few n-grams say little: texts that merely share a passage agree on them.
    So a set keeps its fullest parts, one more than the n-grams in which a similar set
    can differ. At least one of them is the same in the similar set; and as both rank
    their parts alike, the set with the higher limit keeps one that the other keeps too.
    """
    tops, parts = size_classes(percent)
    own = np.searchsorted(tops, counts)
    starts = np.cumsum(counts) - counts
    out, owners = [], []
    for step in (0, 1):
        kind = own + step
        use = (counts > 0) & (parts[kind] > 1)
        if step:
            use &= counts * 100 >= percent * (tops[own] + 1)
        chosen = np.flatnonzero(use)
        if not len(chosen):
            continue
        n = parts[kind[chosen]]
        base = np.cumsum(n) - n
        member = np.repeat(use, counts)
        place = np.repeat(np.arange(len(chosen)), counts[chosen])
        mine = grams[member]
        part = base[place] + (mix(mine) % n[place].astype(_U64)).astype(np.int64)
        total = np.repeat(mix((kind[chosen] + 1).astype(_U64)), n) + ranges(np.zeros(len(n), np.int64), n).astype(_U64)
        order = np.argsort(part, kind="stable")
        filled = np.bincount(part, minlength=len(total))
        ends = np.concatenate([[0], np.cumsum(filled)])
        running = np.concatenate([np.zeros(1, _U64), np.cumsum(mix(mine[order] + _U64(0x9E3779B97F4A7C15)))])
        owner = np.repeat(np.arange(len(chosen)), n)
        hashes = mix(mix(total) + running[ends[1:]] - running[ends[:-1]]) & ~_U64(127) | np.repeat(kind[chosen], n).astype(_U64)
        sizes = counts[chosen]
        differ = (sizes + np.minimum(tops[kind[chosen]], sizes * 100 // percent)) * (100 - percent) // (100 + percent)
        most = int(filled.max())
        fullest = np.lexsort((hashes, owner * (most + 1) + most - filled))
        kept = fullest[ranges(np.zeros(len(n), np.int64), n) <= np.repeat(differ, n)]
        out.append(hashes[kept])
        owners.append(chosen[owner[kept]])
    if not out:
        return np.zeros(0, _U64), np.zeros(0, np.int64)
    return np.concatenate(out), np.concatenate(owners)


class _Node:
    __slots__ = ("grams", "children", "leaves", "least", "most", "linked")

    def __init__(self, grams: np.ndarray, size: int):
        self.grams, self.children, self.leaves = grams, {}, []
        self.least = self.most = size  # set sizes below
        self.linked: int | None = None  # a set below, if all below are known to be linked


class PrefixTree:
    """Sets of small integers, each a sorted path, joined as they are added. With ``every``,
    sets are also compared when others link them already."""

    def __init__(self, universe: int, percent: int, every: bool = False):
        self.every = every
        self.root = _Node(np.zeros(0, np.int64), 0)
        self.root.least = 1 << 60
        self.percent, self.inside = percent, np.zeros(universe, bool)
        self.branches: dict[int, set[int]] = {}  # by n-gram: the root's branches with sets that hold it early
        self.parent: list[int] = []
        self.links: list[tuple[int, int]] = []

    def _find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _known(self, i: int, j: int) -> bool:
        """Whether a comparison of the two sets can be left out."""
        return not self.every and self._find(i) == self._find(j)

    def add(self, grams: np.ndarray) -> None:
        """Link the set with those of the tree that are similar and not yet linked with it, and keep it."""
        me = len(self.parent)
        self.parent.append(me)
        self.inside[grams] = True
        # Of two similar sets in one order, the first shared n-gram is among these of both.
        early = grams[:len(grams) - -(-self.percent * len(grams) // 100) + 1].tolist()
        near = set().union(*(self.branches.get(g, ()) for g in early))
        self._search(me, grams, [self.root.children[b] for b in near])
        self.inside[grams] = False
        self._insert(me, grams)
        for g in early:
            self.branches.setdefault(g, set()).add(int(grams[0]))

    def _search(self, me: int, grams: np.ndarray, branches: list[_Node]) -> None:
        share = self.percent, 100 + self.percent
        todo = [(branch, 0, 0) for branch in branches]
        while todo:
            node, depth, common = todo.pop()
            if node.linked is not None and self._known(node.linked, me):
                continue
            depth += len(node.grams)
            if len(node.grams):
                common += int(np.count_nonzero(self.inside[node.grams]))
                left = len(grams) - int(np.searchsorted(grams, node.grams[-1], "right"))
                size = min(max(node.least, depth + left), node.most)  # the size that promises most
                if (common + min(size - depth, left)) * share[1] < share[0] * (len(grams) + size):
                    continue
            for other in node.leaves:
                if not self._known(other, me) and common * share[1] >= share[0] * (len(grams) + depth):
                    self.links.append((other, me))
                    self.parent[self._find(me)] = self._find(other)
            todo.extend((child, depth, common) for child in node.children.values())

    def _insert(self, me: int, grams: np.ndarray) -> None:
        node, at = self.root, 0
        while True:
            node.least, node.most = min(node.least, len(grams)), max(node.most, len(grams))
            if node.linked is None and not node.children and not node.leaves:
                node.linked = me
            elif node.linked is not None and self._find(node.linked) != self._find(me):
                node.linked = None
            if at == len(grams):
                node.leaves.append(me)
                return
            child = node.children.get(int(grams[at]))
            if child is None:
                child = node.children[int(grams[at])] = _Node(grams[at:], len(grams))
                child.leaves.append(me)
                child.linked = me
                return
            n = min(len(child.grams), len(grams) - at)
            differ = np.flatnonzero(child.grams[:n] != grams[at:at + n])
            same = int(differ[0]) if len(differ) else n
            if same < len(child.grams):  # split the edge
                top = _Node(child.grams[:same], child.least)
                top.most, top.linked = child.most, child.linked
                child.grams = child.grams[same:]
                top.children[int(child.grams[0])] = child
                node.children[int(grams[at])] = child = top
            node, at = child, at + same


def similar_sets(sets: list[np.ndarray], percent: int, every: bool = False) -> list[tuple[int, int]]:
    """Links that join every two sets with a similarity of ``percent`` or more, directly or by others;
    with ``every``, all of them directly."""
    distinct, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(distinct), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(distinct))
    tree = PrefixTree(len(distinct), percent, every)
    for grams in np.split(rank[codes], np.cumsum([len(s) for s in sets])[:-1]):
        tree.add(np.sort(grams))
    return tree.links


def described_sets(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each row's doc_id, number of shingles, and hashes of the whole shingle set and of its parts.

    The arrays at work are many times as large as a slice's text, so slices are small.
    """
    for part in slices(batches, limit=SMALL_SLICE_BYTES):
        grams, counts = gram_sets(part["text"], size)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        sums = np.concatenate([np.zeros(1, _U64), np.cumsum(mix(grams))])
        whole = mix(sums[bounds[1:]] - sums[bounds[:-1]] + counts.astype(_U64))
        found, owner = signatures(grams, counts, percent)
        # Of equal sets in a slice, one brings the signatures.
        known = np.flatnonzero(pc.is_valid(part["doc_id"]).to_numpy(zero_copy_only=False))
        bringing = np.zeros(part.num_rows, bool)
        bringing[known[np.unique(whole[known], return_index=True)[1]]] = True
        found, owner = found[bringing[owner]], owner[bringing[owner]]
        order = np.argsort(owner, kind="stable")
        yield pa.RecordBatch.from_arrays([
            part["doc_id"], pa.array(counts), pa.array(whole.view(np.int64)),
            list_column(found[order].view(np.int64), np.bincount(owner, minlength=part.num_rows), pa.int64()),
        ], names=["doc_id", "n_shingles", "whole", "signatures"])


def _linked_sets(docs: DataFrame, size: int, percent: int, every: bool) -> tuple[DataFrame, DataFrame]:
    """Each row's shingle set (doc_id, n_shingles, whole: the set's hash), and links between sets (a, b)."""

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = materialize(docs.mapInArrow(
        lambda batches: described_sets(batches, size, percent), "doc_id long, n_shingles long, whole long, signatures array<long>"))
    usable = described.where("n_shingles > 0 and doc_id is not null")
    # From here on, equal sets are one: they go by their hash. In each size class they are a node of their own.
    met = usable.select("whole", "n_shingles", F.explode("signatures").alias("signature")).repartition("signature").distinct()
    met = met.withColumn("n", F.count("*").over(Window.partitionBy("signature"))).where("n > 1").drop("n")
    met = materialize(met.withColumn("node", F.xxhash64("whole", F.col("signature").bitwiseAND(127))))
    groups = met.groupBy("signature").agg(
        F.count("*").alias("members"), F.bit_xor("node").alias("who"), F.min("node").alias("first"),
        F.sum("n_shingles").alias("grams")).where("members > 1")
    # Many parts bring the same sets together: one of them is enough.
    groups = groups.groupBy("members", "who", "first", "grams").agg(F.min("signature").alias("signature"))
    met = materialize(met.join(groups.select("signature", "first", "grams"), "signature"))
    # Sets of a class that meet, directly or by others, share one tree if it isn't too large for that.
    met = met.join(connected_components(met.select(F.col("node").alias("a"), F.col("first").alias("b"))), "node")
    total = met.select("root", "whole", "n_shingles").distinct().groupBy("root").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("grams") / TREE_GRAMS).cast("int")
    own = F.pmod(F.xxhash64("whole"), blocks).cast("int")
    met = met.join(total, "root")
    met = materialize(met.where(F.col("total") <= TREE_GRAMS).select("whole", F.col("root").alias("tree")).union(
        met.where(F.col("total") > TREE_GRAMS).select(
            "whole", "signature", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
            "whole", F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other")))).distinct())

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            grams, counts = gram_sets(part["text"], size)
            sets = list_column(grams.view(np.int64), counts, pa.int64())
            doc = pc.list_parent_indices(part["trees"])
            yield pa.RecordBatch.from_arrays([part["trees"].flatten(), part["whole"].take(doc), sets.take(doc)],
                                             names=["tree", "whole", "grams"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "tree"):
            ids = group["whole"].to_numpy()
            sets = [s.values.to_numpy().view(_U64) for s in group["grams"]]
            links = np.array(similar_sets(sets, percent, every), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], names=["a", "b"])

    # The first document with each set brings it to its trees.
    holders = usable.join(met.groupBy("whole").agg(F.collect_set("tree").alias("trees")), "whole").groupBy("whole", "trees").agg(
        F.min("doc_id").alias("doc_id"))
    sets = docs.join(holders.hint("shuffle_hash"), "doc_id").mapInArrow(shingle, "tree long, whole long, grams array<long>")
    links = sets.repartition("tree").sortWithinPartitions("tree").mapInArrow(join, "a long, b long")
    return described, materialize(links)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by the Jaccard similarity of their ``size``-word shingles.

    Two documents are linked when they share at least ``percent`` in a hundred of all
    the shingles they have. Returns doc_id, n_shingles and component_id, the smallest
    id that a chain of links reaches, one row for each row of ``docs``. A-Z count as
    lower case. A text of fewer words is one shingle; null and empty texts, and rows
    with a null id, are linked with nothing. Repeated rows share their component.
    """
    described, links = _linked_sets(docs, size, percent, every=False)
    roots = connected_components(links).withColumnRenamed("node", "whole")
    grouped_docs = described.select("doc_id", "n_shingles", F.when(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("whole")).alias("whole")).join(
        roots, "whole", "left").select("doc_id", "n_shingles", F.coalesce("root", "whole").alias("component"))
    smallest = grouped_docs.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped_docs.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similarity_links(docs: DataFrame, size: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """All links behind :func:`near_duplicates`, which keeps only the groups that they form.

    Returns the rows of ``docs`` as doc_id, n_shingles, shingle_set (a hash that equal sets
    share) and n_links, the number of other rows that are similar, equal ones included; and
    every pair of different sets that are similar, once, as a < b. Rows with a null id and
    texts without words have no set and no links.
    """
    described, links = _linked_sets(docs, size, percent, every=True)
    links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    rows = described.select("doc_id", "n_shingles", F.when(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("whole")).alias("shingle_set"))
    held = rows.where("shingle_set is not null").groupBy("shingle_set").agg(F.count("*").alias("n"))
    near = links.union(links.select("b", "a")).join(held.withColumnRenamed("shingle_set", "b"), "b").select("a", "n")
    counts = near.union(held.select("shingle_set", F.col("n") - 1)).groupBy("a").agg(F.sum("n").alias("n_links"))
    return rows.join(counts.withColumnRenamed("a", "shingle_set"), "shingle_set", "left").select(
        "doc_id", "n_shingles", "shingle_set", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")), links


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)
