"""Near duplicates: documents whose sets of word shingles have a high Jaccard index.

A signature tree holds documents in its leaves. Every node carries the OR of the
token bitmaps below it and their range of set sizes, which bound the overlap of
any two documents below two nodes. Walking two trees together, or one with
itself, drops every pair of nodes whose bound is too low; what remains is compared
exactly. Documents that are already connected are not compared again, so a group of
n copies costs about n comparisons and no list of pairs is made.

One tree over a whole corpus would have bitmaps full of ones. Documents are
therefore first put into groups that share a band of minimum hashes: a pair at
the required similarity shares none with probability below ``MISS``. Equal
sets count once. A group is dealt to trees of bounded size. Where it needs several,
the documents not yet connected to its largest component are taken to all its
trees in turn, until every pair of components has been compared.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.functions.graph import connected_components
from isoframe.llm.sieve import concerned, keep_one_row
from isoframe.llm.words import BLANK_SEPARATED, mix, row_slices, run_hashes, text_bytes, word_hashes, word_spans
from isoframe.session import materialise
from isoframe.sources.tables import table_path

WORDS = 5
PERCENT = 80
#: Chance that two documents just similar enough share no band.
MISS = 1e-9
BAND_ROWS = 6
#: Documents and shingles of one tree, and documents carried to all trees of a group at a time.
TREE_DOCS = 2048
TREE_SHINGLES = 4_000_000
CARRIED_DOCS = 4096
_FAN = 8


# --- shingle sets and bands, inside tasks --------------------------------------

def shingle_sets(column, length: int):
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    for first, last in row_slices(column):
        data, offsets = text_bytes(column.slice(first, last - first))
        starts, ends, counts = word_spans(data, offsets, BLANK_SEPARATED)
        words = word_hashes(data, starts, ends)
        runs = run_hashes(words, length)
        for a, b in zip(counts[:-1], counts[1:]):
            if b - a >= length:
                yield np.unique(runs[a:b - length + 1])
            else:
                yield run_hashes(words[a:b], b - a) if b > a else runs[:0]


def bands_needed(percent: int) -> int:
    """Bands after which a pair of this similarity is missed with probability ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log1p(-(percent / 100) ** BAND_ROWS))


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One row of band keys per non-empty set: hashes of ``BAND_ROWS`` minimum hashes each."""
    seeds = np.random.default_rng(1).integers(0, 1 << 32, (2, bands * BAND_ROWS), dtype=np.uint32)
    least = np.empty((len(sets), bands * BAND_ROWS), dtype=np.uint32)
    sizes = np.cumsum([0] + [len(s) for s in sets])
    first = 0
    while first < len(sets):                 # as many sets at once as fit a processor's cache
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + 65_536, side="right")) - 1)
        low = np.concatenate(sets[first:last]).astype(np.uint32)
        at = sizes[first:last] - sizes[first]
        for i, (flip, factor) in enumerate(seeds.T):
            least[first:last, i] = np.minimum.reduceat((low ^ flip) * (factor | np.uint32(1)), at)
        first = last
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands))
    for i in range(BAND_ROWS):
        keys = mix(keys + least[:, i::BAND_ROWS].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signer(length: int, bands: int):
    def sign(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), length))
            filled = [s for s in sets if len(s)]
            digests = [_digest(s) for s in sets]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            keys = band_keys(filled, bands) if filled else np.empty((0, bands), np.int64)
            ends = np.concatenate(([0], np.cumsum(sizes > 0))) * bands
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(digests, pa.binary()),
                 pa.array([int.from_bytes(d[:8], "little", signed=True) for d in digests], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))],
                names=["doc_id", "n_shingles", "digest", "vertex", "bands"])
    return sign


# --- trees, inside tasks ---------------------------------------------------------

class SignatureTree:
    """Levels of nodes over documents, from the documents themselves (level 0) to the top."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray, bits: int):
        smallest = np.array([sets[m][0] for m in members], dtype=np.uint64)
        sizes = np.array([len(sets[m]) for m in members], dtype=np.int64)
        order = np.lexsort((sizes, smallest))     # similar documents tend to share their smallest hash
        self.members, sizes = members[order], sizes[order]
        bitmaps = np.zeros((len(members), bits // 8), dtype=np.uint8)
        for row, m in enumerate(self.members):
            flags = np.zeros(bits, dtype=bool)
            flags[(sets[m] >> np.uint64(32)) % np.uint64(bits)] = True
            bitmaps[row] = np.packbits(flags)
        bitmaps = bitmaps.view(np.uint64)
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > _FAN:
            bitmaps, low, high, hidden = self.levels[-1]
            cut = np.arange(0, len(low), _FAN)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, cut), np.minimum.reduceat(low, cut),
                                np.maximum.reduceat(high, cut), np.maximum.reduceat(hidden, cut)))


def _possible(one, other, i, j, percent: int) -> np.ndarray:
    """Whether any two documents below nodes ``i`` and ``j`` can be similar enough.

    Shared shingles set shared bits, and at most as many more are shared as either
    side hides behind bits that are set already.
    """
    (bits_a, low_a, high_a, hidden_a), (bits_b, low_b, high_b, hidden_b) = one, other
    fit = (100 * high_a[i] >= percent * low_b[j]) & (100 * high_b[j] >= percent * low_a[i])
    i, j = i[fit], j[fit]
    shared = np.empty(len(i), dtype=np.int64)
    step = max(1, (16 << 20) // (8 * bits_a.shape[1]))
    for a in range(0, len(i), step):
        part = slice(a, a + step)
        shared[part] = np.bitwise_count(bits_a[i[part]] & bits_b[j[part]]).sum(axis=1, dtype=np.int64)
    most = shared + np.minimum(hidden_a[i], hidden_b[j])
    fit[fit] = (100 + percent) * most >= percent * (low_a[i] + low_b[j])
    return fit


def candidate_pairs(one: SignatureTree, other: SignatureTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents that the walk down both trees cannot rule out, each once."""
    same = one is other
    depth = max(len(one.levels), len(other.levels)) - 1
    top = [min(depth, len(t.levels) - 1) for t in (one, other)]
    i, j = np.meshgrid(np.arange(len(one.levels[top[0]][0])), np.arange(len(other.levels[top[1]][0])), indexing="ij")
    i, j = i.ravel(), j.ravel()
    while True:
        keep = np.flatnonzero(i <= j) if same else np.arange(len(i))
        keep = keep[_possible(one.levels[top[0]], other.levels[top[1]], i[keep], j[keep], percent)]
        i, j = i[keep], j[keep]
        if top == [0, 0]:
            if same:
                i, j = i[i != j], j[i != j]
            return one.members[i], other.members[j]
        down = max(top)
        for side, tree in enumerate((one, other)):
            if top[side] == down:
                nodes = (i, j)[side]
                below = np.minimum((nodes + 1) * _FAN, len(tree.levels[down - 1][0])) - nodes * _FAN
                first = np.repeat(nodes * _FAN - (np.cumsum(below) - below), below)
                children = first + np.arange(below.sum())
                i, j = (children, np.repeat(j, below)) if side == 0 else (np.repeat(i, below), children)
                top[side] -= 1


def connect(sets: list[np.ndarray], labels: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Give one label to all documents connected by similar pairs among the candidates."""
    labels = labels.copy()
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    for begin, end in zip(*_runs(left)):
        a, others = left[begin], right[begin:end]
        others = others[labels[others] != labels[a]]
        if not len(others):
            continue
        mine, theirs = sets[a], np.concatenate([sets[b] for b in others])
        sizes = np.array([len(sets[b]) for b in others])
        found = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
        overlap = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        similar = 100 * overlap >= percent * (len(mine) + sizes - overlap)
        if similar.any():
            joined = np.append(labels[others[similar]], labels[a])
            labels[np.isin(labels, joined)] = joined.min()
    return labels


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else values
    return first, np.append(first[1:], len(values)) if len(values) else values


def _tree_task(length: int, percent: int):
    """Connect the documents of one tree, or those carried to it with the tree's own."""
    def link(table: pa.Table) -> pa.Table:
        texts, vertices = table.column("text").combine_chunks(), table.column("vertex").to_numpy()
        sets, rows = [], []
        for row, shingles in enumerate(shingle_sets(texts, length)):
            # A repeated doc_id may bring a text that is not the one grouped here.
            if int.from_bytes(_digest(shingles)[:8], "little", signed=True) == vertices[row]:
                sets.append(shingles)
                rows.append(row)
        rows = np.array(rows, dtype=np.int64)
        before = table.column("label").to_numpy()[rows]
        carried = table.column("carried").to_numpy(zero_copy_only=False)[rows]
        after = before
        if len(rows):
            bits = min(max(512, 1 << int(2 * max(map(len, sets)) - 1).bit_length()), 1 << 15)
            trees = [SignatureTree(sets, np.flatnonzero(side), bits) for side in (~carried, carried) if side.any()]
            after = connect(sets, before, *candidate_pairs(trees[0], trees[-1], percent), percent)
        return pa.table({"group": table.column("group").take(rows), "tree": table.column("tree").take(rows),
                         "vertex": pa.array(vertices[rows]), "doc_id": table.column("doc_id").take(rows),
                         "before": pa.array(before), "label": pa.array(after)})
    return link


# --- the join ------------------------------------------------------------------------

def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``vertex`` and ``group`` of every set that shares a band with another."""
    bands = sets.select("vertex", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("vertex").alias("hub"), F.max("vertex").alias("top")).where("hub < top")
    edges = bands.join(shared, "band").where("vertex > hub").select(F.col("vertex").alias("u"), F.col("hub").alias("v"))
    return connected_components(edges.distinct()).withColumnRenamed("label", "group")


def _link(members: DataFrame, texts: DataFrame, length: int, percent: int, id_type: str) -> DataFrame:
    schema = f"group BIGINT, tree BIGINT, vertex BIGINT, doc_id {id_type}, before BIGINT, label BIGINT"
    return materialise(members.join(concerned(texts, members), "doc_id").groupBy("group", "tree").applyInArrow(
        _tree_task(length, percent), schema))


def _merge(linked: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with labels that join what ``linked`` found connected."""
    edges = linked.where("before != label").select(F.col("before").alias("u"), F.col("label").alias("v")).distinct()
    new = connected_components(edges).select(F.col("vertex").alias("label"), F.col("label").alias("_joined"))
    return materialise(members.join(new, "label", "left").withColumn("label", F.coalesce("_joined", "label")).drop("_joined"))


def _join_trees(members: DataFrame, texts: DataFrame, length: int, percent: int, id_type: str) -> DataFrame:
    """Connect the documents of groups that hold several trees, each tree connected in itself.

    A round takes documents to all trees of their group, after which all their
    links are known. Whatever remains and is not in the group's largest component may
    still have unknown links; when nothing remains, all components are whole.
    """
    members = members.withColumn("done", F.lit(False))
    round_number = 0
    while True:
        sizes = members.groupBy("group", "label").agg(F.count("*").alias("n"))
        largest = sizes.groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
        open_docs = members.join(largest, "group").where("NOT done AND (label != largest)") if round_number else \
            members.where("tree = 0")
        shares = open_docs.groupBy("group").agg(F.ceil(F.count("*") / CARRIED_DOCS).alias("shares"))
        carried = materialise(open_docs.join(shares, "group").where(
            F.pmod(F.xxhash64("vertex", F.lit(round_number)), "shares") == 0).select(members.columns))
        if carried.isEmpty():
            if round_number and open_docs.isEmpty():    # in round 0, all first trees may be empty
                return members
            round_number += 1
            continue
        trees = members.join(carried.select("group").distinct(), "group").select("group", "tree").distinct()
        rows = members.join(trees.select("group").distinct(), "group", "left_semi").withColumn("carried", F.lit(False)) \
            .unionByName(carried.drop("tree").join(trees, "group").withColumn("carried", F.lit(True)))
        linked = _link(rows.drop("done"), texts, length, percent, id_type)
        finished = carried.select("vertex", F.lit(True).alias("_now"))
        members = _merge(linked, members).join(finished, "vertex", "left") \
            .withColumn("done", F.col("done") | F.coalesce("_now", F.lit(False))).drop("_now")
        members = materialise(members)
        round_number += 1


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Connected components of documents whose shingle sets overlap enough.

    ``docs`` has ``doc_id`` and ``text``. Two documents are linked when their sets of
    distinct runs of ``words`` blank-separated words, A-Z read as a-z, have a Jaccard
    index of ``percent`` per cent or more. Returns per row ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest ``doc_id`` that can be reached.

    A text of fewer words is one shingle; one without words, like a null text, is
    linked with nothing. A row without a ``doc_id`` has no component. Repeated rows get
    the same answer.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    sets = materialise(texts.mapInArrow(
        _signer(words, bands_needed(percent)),
        f"doc_id {id_type}, n_shingles BIGINT, digest BINARY, vertex BIGINT, bands ARRAY<BIGINT>"))
    named = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct = named.groupBy("digest", "vertex", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))

    members = materialise(_candidate_groups(named).join(distinct, "vertex").select(
        "group", "vertex", F.col("first_id").alias("doc_id"), "n_shingles"))
    large = materialise(members.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / TREE_DOCS, F.sum("n_shingles") / TREE_SHINGLES)).alias("trees")).where("trees > 1"))
    members = materialise(members.join(large, "group", "left").select(
        "group", F.pmod(F.xxhash64("doc_id"), F.coalesce("trees", F.lit(1))).alias("tree"), "vertex", "doc_id",
        F.col("vertex").alias("label"), F.lit(False).alias("carried")))
    linked = _link(members, texts, words, percent, id_type).drop("before").distinct()
    several = linked.join(large, "group", "left_semi")
    if not several.isEmpty():
        joined = _join_trees(several, texts, words, percent, id_type)
        linked = linked.join(large, "group", "left_anti").unionByName(joined.select(linked.columns))

    components = linked.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = linked.join(components, "label").select(F.col("doc_id").alias("first_id"), F.col("vertex"), "component_id")
    groups = distinct.join(found, ["first_id", "vertex"], "left") \
        .withColumn("component_id", F.coalesce("component_id", "first_id")) \
        .where("copies > 1 OR component_id != first_id").select("digest", "component_id")
    return sets.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, row_id: str | None = None) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest ``doc_id``.

    ``row_id`` names a column that tells the rows apart, see ``keep_one_row``.
    """
    return keep_one_row(docs, lambda rows: near_duplicates(rows, words, percent).where("component_id != doc_id"), row_id)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents that share 85% of their four-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")), words=4, percent=85)
