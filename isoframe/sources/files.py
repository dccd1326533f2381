"""Landing raw files: FASTQ reads, FASTA assemblies and tool text reports.

The table of files is dealt out over the tasks, and each task reads its files one
after the other, so no list of names passes through one process and no text is moved
to find its isolate. A file is read from start to end: gzip and bzip2 streams cannot
be split, and a FASTQ quality line may itself begin with ``@``, so records are taken
strictly four lines at a time. Files are opened through ``pyarrow.fs``, so local and
cluster file systems work alike.

A file listed for several isolates is landed once for each. A table without files
gives no rows, and so does an empty file.
"""

from __future__ import annotations

import bz2
import gzip
import io
from itertools import islice

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Records that leave a task together.
BATCH = 8192
#: Most tasks per core for one landing; beyond it a task reads several files.
TASKS_PER_CORE = 32


def open_text(path: str, encoding: str = "ascii", newline: str = "") -> io.TextIOBase:
    """Open a possibly compressed file (gzip or bzip2 by magic bytes) as text."""
    if "://" in path:
        filesystem, inner = pafs.FileSystem.from_uri(path)
    elif path.startswith("file:"):
        filesystem, inner = pafs.LocalFileSystem(), path[5:]
    else:
        filesystem, inner = pafs.LocalFileSystem(), path
    raw = filesystem.open_input_stream(inner)
    buffered = io.BufferedReader(raw)
    magic = buffered.peek(3)[:3]
    if magic[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=buffered)
    elif magic == b"BZh":
        stream = bz2.BZ2File(buffered)
    else:
        stream = buffered
    return io.TextIOWrapper(stream, encoding=encoding, errors="replace", newline=newline)


def _strip_eol(line: str) -> str:
    return line[:-1] if line.endswith("\n") else line


def fastq_records(path: str):
    """(record_no, name, seq, qual) of one FASTQ file, in file order."""
    with open_text(path) as f:
        n = 0
        while True:
            head = f.readline()
            if not head:
                return
            seq, plus, qual = f.readline(), f.readline(), f.readline()
            if not qual:
                raise ValueError(f"{path}: truncated record after record {n}")
            if not head.startswith("@") or not plus.startswith("+"):
                raise ValueError(f"{path}: record {n + 1} is not a FASTQ record")
            n += 1
            yield n, _strip_eol(head)[1:].rstrip("\r"), _strip_eol(seq).rstrip("\r"), _strip_eol(qual).rstrip("\r")


def _sequence(lines: list[str]) -> str:
    """Sequence lines as written (their own ``\n`` or ``\r\n`` breaks), without the final break."""
    text = "".join(lines)
    return text[:-2] if text.endswith("\r\n") else text[:-1] if text.endswith("\n") else text


def fasta_records(path: str):
    """(record_no, header, seq) of one FASTA file; line breaks inside a sequence are kept."""
    with open_text(path) as f:
        n, header, lines = 0, None, []
        for line in f:
            if line.startswith(">"):
                if header is not None:
                    yield n, header, _sequence(lines)
                n += 1
                header, lines = _strip_eol(line)[1:].rstrip("\r"), []
            elif header is not None and line.strip("\r\n"):
                lines.append(line)
        if header is not None:
            yield n, header, _sequence(lines)


def report_lines(path: str):
    """(line_no, line) of one text file; a final line break does not make an empty last line."""
    with open_text(path, "utf-8", "\n") as f:
        for number, line in enumerate(f, 1):
            yield number, line[:-1].removesuffix("\r") if line.endswith("\n") else line


def _land(files: DataFrame, records, fields: str) -> DataFrame:
    """The columns of ``files`` beside each record that ``records(path)`` gives, one file after the other."""
    tasks = min(max(files.count(), 1), TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism)
    added = StructType.fromDDL(fields)
    kinds = to_arrow_schema(added)

    def read(batches):
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                found = records(path)
                while rows := list(islice(found, BATCH)):
                    beside = batch.take(pa.array([i] * len(rows)))
                    yield pa.RecordBatch.from_arrays(
                        [*beside.columns, *map(pa.array, zip(*rows), kinds.types)], names=[*batch.schema.names, *kinds.names])

    return files.repartition(tasks).mapInArrow(read, StructType(files.schema.fields + added.fields))


def land_reads(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per FASTQ record of ``files(path, isolate, mate)``, with further columns of ``files`` beside it."""
    beside = [c for c in files.columns if c not in ("path", "isolate", "mate")]
    landed = _land(files, fastq_records, "record_no BIGINT, read_name STRING, seq STRING, qual STRING")
    return landed.withColumnRenamed("path", "file_path") \
        .select("isolate", "file_path", "mate", "record_no", "read_name", "seq", "qual", *beside)


def land_assemblies(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per FASTA record of ``files(path, isolate)``, with further columns of ``files`` beside it."""
    beside = [c for c in files.columns if c not in ("path", "isolate")]
    landed = _land(files, fasta_records, "record_no INT, header STRING, seq STRING")
    return landed.withColumnRenamed("path", "file_path") \
        .select("isolate", "file_path", "record_no", "header", "seq", *beside)


def land_text_reports(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``files(path, isolate, tool)`` -> one row per report line, numbered from 1.

    Further columns of ``files``, such as the run time, stand beside each of its lines.
    A carriage return before a line feed is removed.
    """
    beside = [c for c in files.columns if c not in ("path", "isolate", "tool")]
    landed = _land(files, report_lines, "line_no INT, line STRING")
    return landed.withColumnRenamed("path", "report_file") \
        .select("isolate", "tool", "report_file", "line_no", "line", *beside)
