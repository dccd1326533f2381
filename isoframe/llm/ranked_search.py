"""Ranked search of texts by words, through sketches that bound every document's score.

A document's impact of a word is its count there, saturated and scaled by the document's
length. The index folds all impacts of a document into one short sketch: each word is hashed
to ``PROBES`` coordinates and every coordinate keeps the largest impact that fell on it. The
smallest of a word's coordinates is therefore never below its impact, and the weighted sum over
a query's words is an upper bound of the document's score.

A search looks all queries up in all sketches, in blocks of queries. It scores the documents
with the highest bounds exactly, from their texts; the last of the wanted places then holds a
score that a document's bound must reach to matter. All documents above it are scored exactly
too, so the result is that of scoring every document. Sketches are read where they lie, and only
the texts that are scored are moved.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z read as a-z. Null
texts have no words. A document or query without words matches nothing. Documents of equal
score are ordered by id; a document without an id counts in the statistics but is not found.
Rows with equal ids are one result, by the best of their scores; queries with equal ids are one
query. A sketch grows with the different words of its text, so long texts are bounded as closely as short ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isoframe.llm.sieve import concerned
from isoframe.llm.words import ALPHANUMERIC, row_slices, text_bytes, word_hashes, word_spans
from isoframe.session import stored
from isoframe.sources.tables import table_path

#: Coordinates per different word of a document (at least), and how many each word has.
SPREAD, PROBES = 8, 3
#: Sketches keep impacts in this unit, rounded up; the largest impact is a million.
UNIT = 4096
#: How many times the wanted documents are scored to find the score that others must reach.
AHEAD = 10
#: Words of queries that are looked up at once (some 100 bytes each in every task).
BLOCK_WORDS = 200_000


def impact(times, length_share):
    """A word's count in a document, saturated; ``length_share`` is 100 for a document of average length."""
    return 1_000_000_000 * times // (1000 * times + 8 * length_share)


def _texts_words(texts):
    """The sorted different word hashes of each text with their counts."""
    for first, last in row_slices(texts):
        data, offsets = text_bytes(texts.slice(first, last - first))
        starts, ends, counts = word_spans(data, offsets, ALPHANUMERIC)
        hashes = word_hashes(data, starts, ends)
        for i in range(last - first):
            yield np.unique(hashes[counts[i]:counts[i + 1]], return_counts=True)


class Queries:
    """A block of queries: their different words, and one entry per query and word."""

    def __init__(self, ids: list, texts: list[str]):
        found = [words for words, _ in _texts_words(pa.array(texts, pa.large_string()))]
        by_id = {}
        for name, words in zip(ids, found):
            by_id[name] = np.union1d(by_id[name], words) if name in by_id else words
        filled = {name: words for name, words in by_id.items() if len(words)}
        self.ids = list(filled)
        sizes = [len(words) for words in filled.values()]
        self.begins = np.cumsum([0, *sizes])[:-1]
        self.words, self.entry = np.unique(np.concatenate([*filled.values(), np.empty(0, np.uint64)]), return_inverse=True)
        self.weights, self.documents, self.terms = None, 0, 0

    def weigh(self, documents: int, terms: int, frequency: dict[int, int]) -> None:
        """Take the corpus counts: documents with words, all words, and per query word the documents that hold it."""
        held = np.array([frequency.get(i, 0) for i in range(len(self.words))], dtype=np.int64)
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
        self.weights, self.documents, self.terms = weights[self.entry], documents, terms

    def times(self, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each of the different words occurs in a document with these sorted words and counts."""
        out = np.zeros(len(self.words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        out[at[known]] = times[known]
        return out

    def length_share(self, length: int) -> int:
        return 10 + 90 * length * self.documents // self.terms

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """Every query's score of a document with these impacts of the different words."""
        return np.add.reduceat(impacts[self.entry] * self.weights, self.begins)


def _blocks(queries: DataFrame, block_words: int):
    """The queries in blocks of at most ``block_words`` words, or one longer query, read one after the other."""
    ids, texts, size = [], [], 0
    for name, text in queries.orderBy(queries.columns[0]).toLocalIterator():
        words = len(text or "") // 2 + 1      # no text has more words than this
        if ids and size + words > block_words and name != ids[-1]:
            yield Queries(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(name)
        texts.append(text)
        size += words
    if ids:
        yield Queries(ids, texts)


def _corpus_counts(docs: DataFrame, queries: Queries) -> tuple[int, int, dict[int, int]]:
    """Documents with words, their words, and for each of the queries' words the documents that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches):
        held, filled, total = np.zeros(len(shared.value.words), dtype=np.int64), 0, 0
        for batch in batches:
            for found, times in _texts_words(batch.column(0)):
                filled += len(found) > 0
                total += int(times.sum())
                held += shared.value.times(found, times) > 0
        word = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(([-2, -1], word)), pa.int64()),
                                          pa.array(np.concatenate(([filled, total], held[word])), pa.int64())], names=["word", "n"])

    counts = {word: n for word, n in docs.select("text").mapInArrow(count, "word BIGINT, n BIGINT")
              .groupBy("word").agg(F.sum("n")).collect()}
    return counts.pop(-2, 0), counts.pop(-1, 0), counts


def _coordinates(words: np.ndarray, size: int) -> np.ndarray:
    """The places of each word in a sketch of ``size`` coordinates, a power of two; one row per probe."""
    return np.stack([(words >> np.uint64(21 * i)) & np.uint64(size - 1) for i in range(PROBES)]).astype(np.int64)


def build_index(docs: DataFrame, documents: int, terms: int) -> DataFrame:
    """``doc_id`` and ``sketch`` of every document, for a corpus of so many documents and words."""
    def fold(batches):
        for batch in batches:
            sketches = []
            for words, times in _texts_words(batch.column(1)):
                size = 1 << (SPREAD * len(words)).bit_length()
                sketch = np.zeros(size if len(words) else 0, dtype=np.uint8)
                if len(words):
                    impacts = impact(times.astype(np.int64), 10 + 90 * int(times.sum()) * documents // terms)
                    for places in _coordinates(words, size):
                        np.maximum.at(sketch, places, (-(-impacts // UNIT)).astype(np.uint8))
                sketches.append(sketch.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketches, pa.binary())], names=["doc_id", "sketch"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(fold, f"doc_id {id_type}, sketch BINARY"), "sketches", compression="zstd")


def _bounds(index: DataFrame, queries, least: np.ndarray | None, top: int) -> DataFrame:
    """Upper bounds by document and query: all from ``least`` on, or without it the ``top`` highest of each task."""
    def look_up(batches):
        block, places = queries.value, {}
        best, best_ids = np.empty((0, len(block.ids)), dtype=np.int64), None

        def rows(ids, bounds, doc, query):
            return pa.RecordBatch.from_arrays([ids.take(pa.array(doc)), pa.array(query, pa.int32()),
                                               pa.array(bounds[doc, query], pa.int64())], names=["doc_id", "query", "bound"])

        def highest(bounds):
            return np.argpartition(-bounds, top, axis=0)[:top] if len(bounds) > top else \
                np.repeat(np.arange(len(bounds))[:, None], bounds.shape[1], axis=1)

        for batch in batches:
            ids, bounds = batch.column(0), np.zeros((batch.num_rows, len(block.ids)), dtype=np.int64)
            for i, sketch in enumerate(batch.column(1)):
                sketch = np.frombuffer(sketch.as_buffer(), dtype=np.uint8)
                if len(sketch):
                    if len(sketch) not in places:
                        places[len(sketch)] = _coordinates(block.words, len(sketch))
                    bounds[i] = block.scores(sketch[places[len(sketch)]].min(axis=0).astype(np.int64) * UNIT)
            if least is not None:
                yield rows(ids, bounds, *np.nonzero(bounds >= least))
            else:                                   # keep what is among the highest of a query so far
                if best_ids is not None:
                    ids, bounds = pa.concat_arrays([best_ids, ids]), np.concatenate((best, bounds))
                keep = np.unique(highest(bounds))
                best, best_ids = bounds[keep], ids.take(pa.array(keep))
        if best_ids is not None:
            doc = highest(best)
            query = np.broadcast_to(np.arange(len(block.ids)), doc.shape)
            some = best[doc, query] > 0
            yield rows(best_ids, best, doc[some], query[some])

    id_type = index.schema["doc_id"].dataType.simpleString()
    return index.where("doc_id IS NOT NULL").mapInArrow(look_up, f"doc_id {id_type}, query INT, bound BIGINT")


def _scored(docs: DataFrame, pairs: DataFrame, queries) -> DataFrame:
    """The exact scores above 0 of ``pairs`` of documents and queries, from the documents' texts."""
    wanted = stored(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "candidates")
    texts = concerned(docs.select("doc_id", "text"), wanted).join(wanted, "doc_id")

    def score(batches):
        block = queries.value
        for batch in batches:
            doc, query, scores = [], [], []
            for i, (words, times) in enumerate(_texts_words(batch.column(1))):
                if len(words):
                    asked = np.array(batch.column(2)[i].as_py())
                    got = block.scores(impact(block.times(words, times), block.length_share(int(times.sum()))))[asked]
                    doc += [i] * int((got > 0).sum())
                    query += asked[got > 0].tolist()
                    scores += got[got > 0].tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc, pa.int64())), pa.array(query, pa.int32()),
                                              pa.array(scores, pa.int64())], names=["doc_id", "query", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "queries").mapInArrow(score, f"doc_id {id_type}, query INT, score BIGINT") \
        .groupBy("doc_id", "query").agg(F.max("score").alias("score"))


def _first(rows: DataFrame, by: str, top: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc(by), "doc_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``top`` documents of each query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``; the first two columns of ``queries`` are an id and a text.
    """
    spark, index, found = docs.sparkSession, None, []
    docs = docs.select("doc_id", "text")
    queries = queries.select(F.col(queries.columns[0]).alias("query_id"), F.col(queries.columns[1]).alias("text"))
    id_type, doc_type = (df.schema[0].dataType.simpleString() for df in (queries, docs))
    for block in _blocks(queries, block_words):
        if not block.ids:
            continue
        documents, terms, frequency = _corpus_counts(docs, block)
        if not documents:
            break
        block.weigh(documents, terms, frequency)
        index = index or build_index(docs, documents, terms)
        shared = spark.sparkContext.broadcast(block)
        likely = _scored(docs, _first(_bounds(index, shared, None, AHEAD * top), "bound", AHEAD * top), shared)
        last = dict(_first(likely, "score", top).where(F.col("rank") == top).select("query", "score").collect())
        least = np.array([last.get(i, 1) for i in range(len(block.ids))], dtype=np.int64)
        best = _first(_scored(docs, _bounds(index, shared, least, top), shared), "score", top)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query INT, query_id {id_type}")
        found.append(best.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], f"query_id {id_type}, rank INT, doc_id {doc_type}, score BIGINT")
    return reduce(DataFrame.unionByName, found)


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(root, "benchmark")).select("item_id", "text")
    return search(docs, items).withColumnRenamed("query_id", "item_id")
