"""Find and remove documents that contain passages of evaluation benchmarks.

Every task turns the documents it reads into suffix arrays, one per shard of
about a million words, and looks up every suffix of the benchmark items in them
by binary search. A suffix whose first ``window`` words occur in the shard gives
all their places at once; each place is then extended to the longest verbatim
match. Documents are never shuffled, and a shard's size does not depend on the
size of the corpus.

The benchmark reaches the tasks as a broadcast of at most ``BLOCK_WORDS`` words.
A larger benchmark is searched in several passes, each of which adds its matches
to those of the passes before.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z read as
a-z. An item of fewer than ``window`` words is searched as a whole. Null texts
have no words, and an item or a document without words matches nothing. Repeated
rows are judged each on its own. An item without an id counts under the id ''.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.llm.words import ALPHANUMERIC, row_slices, text_bytes, word_hashes, word_spans
from isoframe.session import materialise
from isoframe.sources.tables import table_path

WINDOW = 13
#: A document is contaminated when at least this percentage of its words lies in matches.
HIT_PERCENT = 5
#: Benchmark words broadcast at once (8 bytes each).
BLOCK_WORDS = 8_000_000

_MATCH = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item_id", pa.string()), ("item_start", pa.int32())])
_FOUND = "n_words BIGINT, n_hit BIGINT, matches ARRAY<STRUCT<start: INT, length: INT, item_id: STRING, item_start: INT>>"


def end_marked_words(column) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with a 0 after each text, and where each text begins."""
    data, offsets = text_bytes(column)
    starts, ends, counts = word_spans(data, offsets, ALPHANUMERIC)
    begins = counts + np.arange(len(counts))
    out = np.zeros(begins[-1], dtype=np.uint64)
    out[np.arange(len(starts)) + np.repeat(np.arange(len(counts) - 1), np.diff(counts))] = \
        np.maximum(word_hashes(data, starts, ends), np.uint64(1))
    return out, begins


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Positions of ``words`` in the order of the suffixes that begin there.

    Sorts by one word, then doubles the compared length and re-sorts only what is
    still tied. Each 0 ends a text and is unlike every other 0, so no tie outlasts
    the end of a text.
    """
    order = np.argsort(words)
    values = words[order]
    slots = np.arange(len(words))
    rank = np.empty(len(words), dtype=np.int64)
    new = np.ones(len(words), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (values[1:] == 0)
    depth = 1
    while len(slots):
        group = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = group
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        suffixes = order[slots]
        keys = (rank[suffixes] << 32) | rank[np.minimum(suffixes + depth, len(words) - 1)]
        by_key = np.argsort(keys)
        order[slots] = suffixes[by_key]
        keys = keys[by_key]
        new = np.ones(len(slots), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        depth *= 2
    return order


def common_length(text: np.ndarray, at: np.ndarray, query: np.ndarray, start: np.ndarray,
                  most: np.ndarray | None = None) -> np.ndarray:
    """How many words agree from ``text[at]`` and ``query[start]`` on, up to ``most``."""
    length = np.zeros(len(at), dtype=np.int64)
    live = np.arange(len(at))
    while len(live):
        a, b = text[at[live] + length[live]], query[start[live] + length[live]]
        same = (a == b) & (b != 0)
        if most is not None:
            same &= length[live] < most[live]
        live = live[same]
        length[live] += 1
    return length


def _first_slot(text, order, query, start, need, past: bool) -> np.ndarray:
    """Binary search: the first suffix not below (or, with ``past``, above) each query's first ``need`` words."""
    low, high = np.zeros(len(start), dtype=np.int64), np.full(len(start), len(order), dtype=np.int64)
    while True:
        live = np.flatnonzero(low < high)
        if not len(live):
            return low
        middle = (low[live] + high[live]) // 2
        at, begin = order[middle], start[live]
        same = common_length(text, at, query, begin, need[live])
        whole = same >= need[live]
        last = np.where(whole, 0, same)
        right = np.where(whole, past, text[at + last] < query[begin + last])
        low[live[right]] = middle[right] + 1
        high[live[~right]] = middle[~right]


class Benchmark:
    """Hashed words of a block of items and the suffixes to search for."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        self.ids = ids
        self.words, begins = end_marked_words(pa.array(texts, pa.large_string()))
        sizes = np.diff(begins) - 1
        suffixes = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(ids)), suffixes)
        self.begins = begins
        self.start = np.arange(suffixes.sum()) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes) + begins[self.item]
        self.need = np.minimum(sizes, window)[self.item]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Longest verbatim matches in a shard: place, length, item and place in the item."""
        order = suffix_array(text)
        low = _first_slot(text, order, self.words, self.start, self.need, past=False)
        found = np.flatnonzero(low < len(order))
        found = found[common_length(text, order[low[found]], self.words, self.start[found], self.need[found])
                      >= self.need[found]]
        high = _first_slot(text, order, self.words, self.start[found], self.need[found], past=True)
        # A match that also fits one word earlier is part of the longer match found there. Suffixes with
        # the same window after the same word keep the same places, so these are looked up once.
        before = np.where(self.start[found] > self.begins[self.item[found]], self.words[self.start[found] - 1], 0)
        _, first, kind = np.unique(np.stack([low[found].astype(np.uint64), high.astype(np.uint64), before]),
                                   axis=1, return_index=True, return_inverse=True)
        places = []
        for suffix in first:
            at = order[low[found[suffix]]:high[suffix]]
            places.append(at[text[at - 1] != before[suffix]] if before[suffix] else at)
        times = np.array([len(at) for at in places], dtype=np.int64)[kind]
        suffix = np.repeat(found, times)
        at = np.concatenate([order[:0], *(places[k] for k in kind)])
        length = common_length(text, at, self.words, self.start[suffix])
        item = self.item[suffix]
        return at, length, item, self.start[suffix] - self.begins[item]


def _matcher(benchmark, window: int):
    def scan(batches):
        for batch in batches:
            documents = batch.column(0)
            texts = documents.field("text") if documents.null_count == 0 else documents.flatten()[0]
            for first, last in row_slices(texts):
                part = batch.slice(first, last - first)
                words, begins = end_marked_words(texts.slice(first, last - first))
                at, length, item, item_start = benchmark.value.search(words)
                row = np.searchsorted(begins, at, side="right") - 1
                by_place = np.lexsort((item, at))
                at, length, item, item_start, row = (x[by_place] for x in (at, length, item, item_start, row))
                ids = pa.array(benchmark.value.ids, pa.string()).take(pa.array(item))
                found = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(last - first + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(at - begins[row], pa.int32()), pa.array(length, pa.int32()),
                                                ids, pa.array(item_start, pa.int32())], fields=list(_MATCH)))
                if part.num_columns > 1:      # what the passes before this one found
                    found, at, length = _joined(part.column("matches"), found, begins)
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
                hit = np.concatenate(([0], np.cumsum(np.cumsum(edges[:-1]) > 0)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(begins) - 1, pa.int64()), pa.array(np.diff(hit[begins]), pa.int64()),
                     found], names=["document", "n_words", "n_hit", "matches"])
    return scan


def _joined(earlier, found, begins):
    rows = [(a or []) + b for a, b in zip(earlier.to_pylist(), found.to_pylist())]
    both = pa.array(rows, pa.list_(_MATCH))
    at = np.array([m["start"] + begins[i] for i, r in enumerate(rows) for m in r], dtype=np.int64)
    return both, at, np.array([m["length"] for r in rows for m in r], dtype=np.int64)


def _blocks(items: DataFrame, window: int, block_words: int):
    """The items in blocks of at most ``block_words`` words, or one longer item, read one after the other."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text")).toLocalIterator():
        words = len(row[1] or "") // 2 + 1    # no text has more words than this
        if ids and size + words > block_words:
            yield Benchmark(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(row[0] or "")
        texts.append(row[1])
        size += words
    yield Benchmark(ids, texts, window)


def find_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each document with its benchmark matches.

    Returns ``document`` (a struct of the columns of ``docs``), ``n_words``,
    ``n_hit`` (words inside matches) and ``matches`` (place and length in words,
    the item and the place in it). ``items`` has ``item_id`` and ``text``.
    """
    columns = ["text"] + [c for c in docs.columns if c != "text"]
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"))
    schema = f"document {out.schema['document'].dataType.simpleString()}, {_FOUND}"
    for number, block in enumerate(_blocks(items, window, block_words)):
        if number:
            out = materialise(out).select("document", "matches")
        shared = docs.sparkSession.sparkContext.broadcast(block)
        out = out.mapInArrow(_matcher(shared, window), schema)
    return out


def is_contaminated(percent: int = HIT_PERCENT):
    """Whether enough of a document's words lie in matches."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                        percent: int = HIT_PERCENT) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    clean = find_matches(docs, items, window).where(~is_contaminated(percent))
    return clean.select(*[F.col("document").getField(c).alias(c) for c in docs.columns])


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items found in it."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_matches(docs, spark.read.parquet(table_path(root, "benchmark")))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    longest = F.array_max(F.transform("matches", lambda m: F.struct(m["length"], m["item_id"], m["start"])))
    return found.select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        longest["length"].alias("longest_match"), longest["item_id"].alias("longest_item"),
        longest["start"].alias("longest_start"))
