"""Pack documents into training sequences of power-of-two length.

Every document is tokenized, closed with an end id and cut into pieces whose
lengths are the binary digits of its token count: as many pieces of the longest
length as fit, then one piece per remaining power of two, longest first. Each
piece is a sequence of its own, so no sequence holds text of two documents and
none needs padding. Sequences of equal length share a bucket, from which batches
of one shape are drawn.

Documents are independent, so nothing is shuffled; each task writes its own part of every bucket. A null text is an empty one
and gives the end id alone; repeated rows are packed each on its own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.llm.tokens import shared_encoder, tokenizer_path
from isoframe.session import scratch_path
from isoframe.sources.tables import table_path

LONGEST = 2048
END_ID = 1


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """The lengths of the pieces of ``n`` tokens; ``longest`` is a power of two."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """One row per sequence of ``docs`` (``doc_id``, ``text``).

    ``ids`` holds ``length`` little-endian unsigned 32-bit ids, which stand at
    ``start`` among the ``doc_tokens`` ids of the document.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches):
        encoder, end = shared_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        for batch in batches:
            rows, starts, lengths, totals, pieces = [], [], [], [], []

            def packed():
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                start = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(ids) // 4)
                    pieces.append(ids[4 * start:4 * (start + length)])
                    start += length
                if len(rows) > 20_000:
                    yield packed()
                    rows, starts, lengths, totals, pieces = [], [], [], [], []
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length."""
    sequences.write.partitionBy("length").parquet(path)


def in_buckets(sequences: DataFrame) -> DataFrame:
    """``sequences`` written in buckets of equal length and read from there."""
    spark = sequences.sparkSession
    path = scratch_path(spark, "sequences")
    write_buckets(sequences, path)
    return spark.read.schema(sequences.schema).parquet(path).select(sequences.columns)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into buckets of sequences of at most 2048 tokens, with a checksum of each one's ids."""
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    docs = spark.read.parquet(table_path(root, "documents"))
    return in_buckets(pack_documents(docs, path)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
