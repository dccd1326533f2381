"""k-mer jobs: gene screen, species votes, bottom-s sketches and genome distances.

Scale notes
-----------
* Contig k-mers are produced by the staged cut in ``functions.kmers`` and are
  reduced to the reference k-mers, which are counted first and sent to every
  task if they are few. The contig k-mers never are.
* Reads are never shuffled as text: exact copies share the same record key
  and fingerprint, so they collapse inside the per-read vote aggregation.
* For sketches and k-mer sets, the contigs of an isolate are brought together as
  text, a small part of the size of their hashes, and hashed where they arrive.
* Sketches and whole k-mer sets are compared in blocks (``functions.overlaps``):
  each travels once per block of isolates, not once per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isoframe.functions.graph import connected_components
from isoframe.functions.kmers import canonical_kmers, kmer_hashes, whole_pieces
from isoframe.functions.overlaps import shared_values
from isoframe.operators.catalogue import TAXA_SET, gene_catalogue
from isoframe.operators.qc import READ_KEY, clean_sequence, contig_records, read_fingerprint
from isoframe.session import lookup, materialise, scratch_path, stored
from isoframe.sources.tables import read_table

DEFAULT_K = 21
DEFAULT_S = 1000
DEFAULT_MIN_CONTAINMENT = 0.8
#: Sketch size that no isolate reaches: every hash.
ALL = (1 << 63) - 1
#: Hashes compared per pair, for each hash that pairs are found by.
FINE = 20
#: Most gene k-mers that are sent to every task, with 21 bytes each.
SENT_KMERS = 1 << 21
_PIECES = 32             # pieces of contigs hashed at once
_WAITING = 1 << 20       # hashes kept before repeated and large ones are dropped


# --- k-mer tables -------------------------------------------------------------

def contig_kmers(records: DataFrame, k: int = DEFAULT_K, keep=("isolate",)) -> DataFrame:
    return canonical_kmers(records, "seq", k, list(keep))


def gene_table(ref: DataFrame) -> DataFrame:
    """Genes of the catalogue with a numeric id and their cleaned sequence."""
    return (gene_catalogue(ref).join(ref.select("ref_set", "header", "seq"), ["ref_set", "header"])
            .select(F.xxhash64("ref_set", "header").alias("gid"), "db", "gene", "length",
                    clean_sequence(F.col("seq")).alias("seq")))


def gene_kmers(genes: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(gid, pos, code) for every gene k-mer position; only integers."""
    return canonical_kmers(genes, "seq", k, ["gid"])


def taxon_owned_kmers(ref: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """k-mers found in the references of exactly one taxid: (code, taxid)."""
    taxa = ref.where(F.col("ref_set") == TAXA_SET).select(
        F.split(F.col("header"), "\\|").getItem(1).cast("bigint").alias("taxid"),
        clean_sequence(F.col("seq")).alias("seq"))
    codes = canonical_kmers(taxa, "seq", k, ["taxid"]).select("taxid", "code").distinct()
    return (codes.groupBy("code").agg(F.countDistinct("taxid").alias("_n"), F.min("taxid").alias("taxid"))
            .where(F.col("_n") == 1).select("code", "taxid"))


# --- gene screen --------------------------------------------------------------

def _gene_index(gk: DataFrame) -> dict[str, np.ndarray]:
    """The gene k-mers as arrays sorted by code; ``first`` marks a gene's first place of each code."""
    rows = gk.select("code", "gid", F.col("pos").cast("int").alias("pos")).toArrow()
    code, gid, pos = (rows[c].to_numpy() for c in rows.column_names)
    order = np.lexsort((pos, gid, code))
    code, gid, pos = code[order], gid[order], pos[order]
    first = np.ones(len(code), dtype=bool)
    first[1:] = (code[1:] != code[:-1]) | (gid[1:] != gid[:-1])
    return {"code": code, "gid": gid, "pos": pos, "first": first}


def _present_genes(records: DataFrame, gk: DataFrame, k: int) -> DataFrame:
    """(isolate, gid, _present, _covered): a gene's different k-mers in an isolate and the letters under them.

    Tasks get the gene k-mers as arrays, a fraction of the size of the rows of a broadcast join.
    """
    sent = records.sparkSession.sparkContext.broadcast(_gene_index(gk))

    def genes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = []
        for batch in batches:
            isolate = batch.column("isolate").slice(0, 1)
            codes.append(np.unique(batch.column("code").to_numpy()))
        codes, index = np.unique(np.concatenate(codes)), sent.value
        start = np.searchsorted(index["code"], codes)
        n = np.searchsorted(index["code"], codes, side="right") - start
        rows = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        rows = rows[np.lexsort((index["pos"][rows], index["gid"][rows]))]
        gid, pos = index["gid"][rows], index["pos"][rows].astype(np.int64)
        last = np.append(gid[1:] != gid[:-1], True)
        covered = np.where(last, k, np.minimum(k, np.append(pos[1:], 0) - pos))
        genes = np.append(0, np.flatnonzero(last)[:-1] + 1)
        yield pa.RecordBatch.from_arrays(
            [isolate.take(pa.array(np.zeros(len(genes), dtype=np.int64))), pa.array(gid[genes]),
             pa.array(np.add.reduceat(index["first"][rows].astype(np.int64), genes)),
             pa.array(np.add.reduceat(covered, genes))], names=["isolate", "gid", "_present", "_covered"])

    return canonical_kmers(records, "seq", k, ["isolate"], among=sent).select("isolate", "code").groupBy("isolate") \
        .applyInArrow(genes_of, "isolate STRING, gid BIGINT, _present BIGINT, _covered BIGINT")


def _present_genes_joined(records: DataFrame, gk: DataFrame, k: int) -> DataFrame:
    """``_present_genes`` for more gene k-mers than a task can hold: both sides are shuffled."""
    known = gk.select("code").distinct().hint("merge")
    present = contig_kmers(records, k).join(known, "code").select("isolate", "code").distinct()
    w = Window.partitionBy("isolate", "gid").orderBy("pos")
    covered = present.join(gk.hint("merge"), "code").withColumn("_next", F.lead("pos").over(w)) \
        .withColumn("_cov", F.when(F.col("_next").isNull(), F.lit(k).cast("bigint"))
                    .otherwise(F.least(F.lit(k).cast("bigint"), F.col("_next") - F.col("pos"))))
    return covered.groupBy("isolate", "gid").agg(
        F.countDistinct("code").alias("_present"), F.sum("_cov").alias("_covered"))


def kmer_gene_screen(records: DataFrame, ref: DataFrame, k: int = DEFAULT_K,
                     min_containment: float = DEFAULT_MIN_CONTAINMENT) -> DataFrame:
    """Genes found in each isolate's assembly by shared k-mers.

    containment = distinct gene k-mers present in the isolate / distinct gene
    k-mers; identity = 100 * containment^(1/k); coverage = share of gene
    positions under at least one present k-mer. A gene present under several
    headers keeps its best-contained copy.
    """
    genes = gene_table(ref)
    gk = materialise(gene_kmers(genes, k))
    info = genes.select("gid", "db", "gene", "length").join(
        gk.groupBy("gid").agg(F.countDistinct("code").alias("_gene_n")), "gid")
    per = (_present_genes if gk.count() <= SENT_KMERS else _present_genes_joined)(records, gk, k)
    scored = per.join(lookup(materialise(info)), "gid").select(
        "isolate", "db", "gene",
        (F.col("_present") / F.col("_gene_n")).alias("containment"),
        (F.col("_covered") * 100.0 / F.col("length")).alias("coverage"))
    best = Window.partitionBy("isolate", "db", "gene").orderBy(F.col("containment").desc(),
                                                              F.col("coverage").desc())
    return (scored.where(F.col("containment") >= min_containment)
            .withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .select("isolate", "db", "gene", "containment",
                    (F.pow(F.col("containment"), 1.0 / k) * 100).alias("identity"), "coverage"))


# --- species votes ------------------------------------------------------------

def _assign(votes: DataFrame, key: list[str]) -> DataFrame:
    """Most votes per sequence; ties to the smallest taxid."""
    best = votes.groupBy(*key).agg(F.max(F.struct("votes", (-F.col("taxid")).alias("neg"))).alias("b"))
    return best.select(*key, (-F.col("b.neg")).alias("taxid"))


def kmer_species_vote(records: DataFrame, ref: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each contig goes to the taxid owning most of its k-mers; shares per isolate."""
    key = ["isolate", "file_path", "record_no"]
    owned = materialise(taxon_owned_kmers(ref, k))
    kms = contig_kmers(records, k, key).join(lookup(owned), "code")
    votes = kms.groupBy(*key, "taxid").agg(F.countDistinct("code").alias("votes"))
    assigned = _assign(votes, key)
    contigs = records.select(*key)
    per = contigs.join(assigned, key, "left").groupBy("isolate", "taxid") \
        .agg(F.count(F.lit(1)).alias("n_contigs"))
    totals = contigs.groupBy("isolate").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, "isolate").select(
        "isolate", "taxid", "n_contigs", (F.col("n_contigs") * 100.0 / F.col("_total")).alias("pct"))


def read_species_vote(reads: DataFrame, ref: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each distinct read goes to the taxid owning most of its k-mers; shares per isolate."""
    key = READ_KEY + ["_fp1", "_fp2"]
    fp = read_fingerprint(reads)
    owned = materialise(taxon_owned_kmers(ref, k))
    seqs = fp.select(*key, clean_sequence(F.col("seq")).alias("seq"))
    kms = canonical_kmers(seqs, "seq", k, key, short=True).join(lookup(owned), "code")
    votes = kms.groupBy(*key, "taxid").agg(F.countDistinct("code").alias("votes"))
    assigned = _assign(votes, key).groupBy("isolate", "taxid").agg(F.count(F.lit(1)).alias("n_reads"))
    totals = fp.select(*key).distinct().groupBy("isolate").agg(F.count(F.lit(1)).alias("_total"))
    n_assigned = assigned.groupBy("isolate").agg(F.sum("n_reads").alias("_a"))
    unassigned = totals.join(n_assigned, "isolate", "left") \
        .select("isolate", F.lit(None).cast("bigint").alias("taxid"),
                (F.col("_total") - F.coalesce(F.col("_a"), F.lit(0))).alias("n_reads")) \
        .where(F.col("n_reads") > 0)
    return assigned.unionByName(unassigned).join(totals, "isolate").select(
        "isolate", "taxid", "n_reads", (F.col("n_reads") * 100.0 / F.col("_total")).alias("pct"))


# --- sketches and distances ---------------------------------------------------

def isolate_hashes(records: DataFrame, k: int = DEFAULT_K, s: int = ALL, known: DataFrame | None = None) -> DataFrame:
    """(isolate, hs): the ``s`` smallest different k-mer hashes of each isolate, sorted.

    The text of an isolate's contigs goes to one task, which hashes it piece by piece.
    ``known(isolate, hs)`` holds hashes of earlier contigs, which are merged in there.
    """
    known_too = known is not None

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = np.empty(0, dtype=np.int64), []
        for batch in batches:
            isolate = batch.column("isolate").slice(0, 1)
            if known_too:
                waiting.append(batch.column("hs").flatten().to_numpy(zero_copy_only=False))
            for at in range(0, batch.num_rows, _PIECES):
                hashes = kmer_hashes(batch.column("_seq").slice(at, _PIECES), k)
                waiting.append(hashes[hashes < found[-1]] if len(found) == s else hashes)
                if sum(map(len, waiting)) > len(found) + _WAITING:
                    found, waiting = np.unique(np.concatenate([found, *waiting]))[:s], []
        found = np.unique(np.concatenate([found, *waiting]))[:s]
        if len(found):
            yield pa.RecordBatch.from_arrays(
                [isolate, pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found))], names=["isolate", "hs"])

    parts = whole_pieces(records, "seq", k, ["isolate"]).select("isolate", "_seq")
    if known_too:
        parts = parts.unionByName(known.select("isolate", "hs"), allowMissingColumns=True)
    return parts.groupBy("isolate").applyInArrow(smallest, "isolate STRING, hs ARRAY<BIGINT>")


def bottom_sketches(records: DataFrame, k: int = DEFAULT_K, s: int = DEFAULT_S) -> DataFrame:
    """The s smallest distinct k-mer hashes of every isolate: (isolate, hs), written once."""
    return stored(isolate_hashes(records, k, s), "sketches")


def pair_jaccard(sketches: DataFrame, low: int, k: int = DEFAULT_K, s: int = DEFAULT_S,
                 among: DataFrame | None = None, names: DataFrame | None = None) -> DataFrame:
    """Jaccard estimate per pair that shares one of its ``low`` smallest hashes, after Ondov et al. (2016).

    Up to the smaller of two sketches' last hashes, both list every hash of their isolate.
    All hashes up to there are a random sample of the union of both k-mer sets, and the
    estimate is the share of them found in both. A sketch of fewer than ``s`` hashes
    lists all of its isolate's; with two of these the estimate is the exact index. With
    ``among``, only pairs with one of its isolates. Sketches that are not written need their ``names``.
    """
    return shared_values(sketches, low, s, among, names).select(
        "a", "b", (F.col("shared") / (F.col("listed") - F.col("shared"))).alias("jaccard")) \
        .withColumn("distance", mash_distance(F.col("jaccard"), k))


def mash_distance(j, k: int):
    """Mash distance -ln(2j / (1 + j)) / k; 1 when j is 0."""
    return F.when(j <= 0, F.lit(1.0)).otherwise(-F.log(2 * j / (1 + j)) / k)


def sketch_distances(records: DataFrame, k: int = DEFAULT_K, s: int = DEFAULT_S,
                     isolates: DataFrame | None = None) -> DataFrame:
    """Estimated Jaccard index and distance of every pair that shares one of its ``s`` smallest hashes.

    Finding a related pair takes few hashes, measuring it takes many: the error of an
    estimate from n hashes is about sqrt(j * (1 - j) / n). Pairs are therefore measured on
    ``FINE * s`` hashes, which keeps an index of 0.1 within 0.01 at nearly five deviations.

    Sketches take the more disk the smaller the genomes are. If ``isolates`` names all that have
    records, sketches go straight to where they are compared and are not written before; the
    result should then be read once.
    """
    if isolates is not None:
        return pair_jaccard(isolate_hashes(records, k, FINE * s), s, k, FINE * s, names=isolates)
    return pair_jaccard(bottom_sketches(records, k, FINE * s), s, k, FINE * s)


def nearest_isolates(distances: DataFrame, n: int = 3) -> DataFrame:
    both = distances.select(F.col("a").alias("isolate"), F.col("b").alias("neighbour"), "distance") \
        .unionByName(distances.select(F.col("b").alias("isolate"), F.col("a").alias("neighbour"), "distance"))
    w = Window.partitionBy("isolate").orderBy("distance", "neighbour")
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("isolate", F.col("rank").cast("int").alias("rank"), "neighbour", "distance"))


# --- exact distances and clusters ---------------------------------------------

def jaccard_for_distance(t: float, k: int) -> float:
    """Smallest Jaccard index whose Mash distance is <= t."""
    import math
    x = math.exp(-t * k)          # 2j / (1 + j)
    return x / (2 - x)


def close_pairs(records: DataFrame, k: int = DEFAULT_K, t: float = 0.01, s: int = DEFAULT_S,
                candidate_margin: float = 0.18, among: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Pairs of isolates (a < b) whose exact distance is <= t.

    Candidate pairs come from the sketches with a wide margin below the
    Jaccard index that distance t needs (``candidate_margin`` is about ten
    standard deviations of a 1000-hash estimate); every candidate is then
    checked on the exact k-mer sets. ``among`` can leave out candidates before that.
    """
    j_needed = jaccard_for_distance(t, k)
    if j_needed <= candidate_margin:
        raise ValueError(f"distance {t} is too large: its pairs may share no sketch hash")
    est = pair_jaccard(bottom_sketches(records, k, s), s, k, s)
    likely = est.where(F.col("jaccard") >= max(0.0, j_needed - candidate_margin)).select("a", "b")
    candidates = materialise(among(likely) if among else likely)
    involved = candidates.select(F.explode(F.array("a", "b")).alias("isolate")).distinct()
    kmer_sets = stored(isolate_hashes(records.join(involved, "isolate", "left_semi"), k), "kmer-sets")
    exact = pair_jaccard(kmer_sets, ALL, k, ALL).where(F.col("distance") <= t)
    return exact.join(candidates, ["a", "b"], "left_semi").select("a", "b")


def distance_clusters(records: DataFrame, k: int = DEFAULT_K, t: float = 0.01, s: int = DEFAULT_S,
                      candidate_margin: float = 0.18) -> DataFrame:
    """Single-linkage clusters of isolates whose exact distance is <= t (see ``close_pairs``)."""
    edges = close_pairs(records, k, t, s, candidate_margin)
    vertices = records.select("isolate").distinct()
    linked = connected_components(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    labels = materialise(vertices.join(linked.withColumnRenamed("vertex", "isolate").hint("merge"), "isolate", "left")
                         .select("isolate", F.coalesce("label", "isolate").alias("label")))
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(size.hint("merge"), "label").select("isolate", F.col("label").alias("cluster_id"), "size")


# --- stale matrix check ------------------------------------------------------

TIP_SUFFIX = "_contigs.fa"   # suffix of the assembly links a matrix names its tips by


def matrix_tip_names(lines: DataFrame, suffix: str = TIP_SUFFIX) -> DataFrame:
    """Names of a written square distance matrix from its text lines (``value``).

    Every data row starts with its tip name, so the names come from the first
    field of each row, not from the one header line: the work is spread over
    the rows like any text scan. The header is the line whose first field is
    empty (it starts with a tab) or is not followed by a number.
    """
    fields = F.split(F.regexp_replace(F.col("value"), "\r$", ""), "\t")
    first, second = F.element_at(fields, 1), F.element_at(fields, 2)
    is_row = (F.length(first) > 0) & second.rlike("^-?[0-9.eE+-]+$")
    name = F.when(first.endswith(F.lit(suffix)), first.substr(F.lit(1), F.length(first) - len(suffix))) \
        .otherwise(first)
    return lines.where(is_row).select(name.alias("isolate")).distinct()


def sketch_matrix_lines(isolates: DataFrame, distances: DataFrame, suffix: str = TIP_SUFFIX) -> DataFrame:
    """A square distance matrix as text lines: ``line_no``, ``label`` and ``line``.

    The first line names every isolate; each further one holds an isolate's label and
    its distances in the same order, 1 where a pair is absent. Only present pairs are
    shuffled: the ones between two of them are written as a repeated text.
    """
    names = isolates.agg(F.array_sort(F.collect_set("isolate")).alias("names"))
    places = materialise(names.select(F.size("names").alias("n"), F.posexplode("names").alias("at", "isolate")))
    both = F.inline(F.array(F.struct("a", "b", "distance"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "distance")))
    pairs = distances.select(both) \
        .unionByName(places.select(F.col("isolate").alias("a"), F.col("isolate").alias("b"), F.lit(0.0).alias("distance")))
    placed = pairs.join(places.select(F.col("isolate").alias("b"), "at"), "b")
    gap = F.col("at") - F.coalesce(F.lag("at").over(Window.partitionBy("a").orderBy("at")), F.lit(-1)) - 1
    text = F.concat(F.repeat(F.lit("\t1"), gap), F.lit("\t"), F.abs("distance").cast("decimal(12,9)").cast("string"))
    rows = placed.select("a", "at", text.alias("text")).groupBy("a").agg(
        F.array_sort(F.collect_list(F.struct("at", "text"))).alias("cells"), F.max("at").alias("last"))
    label = F.concat("isolate", F.lit(suffix))
    body = places.join(rows.withColumnRenamed("a", "isolate"), "isolate").select(
        (F.col("at") + 2).cast("bigint").alias("line_no"), label.alias("label"),
        F.concat(label, F.array_join("cells.text", ""), F.repeat(F.lit("\t1"), F.col("n") - F.col("last") - 1)).alias("line"))
    header = names.select(
        F.lit(1).cast("bigint").alias("line_no"), F.lit(".").alias("label"),
        F.concat_ws("\t", F.lit("."), F.transform("names", lambda x: F.concat(x, F.lit(suffix)))).alias("line"))
    return header.unionByName(body)


def write_matrix(lines: DataFrame, path: str) -> None:
    """Write matrix lines in order; the parts of the text, one after the other, are the matrix."""
    lines.orderBy("line_no").select("line").write.text(path)


def stale_distance_names(matrix_names: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the names of a previous distance matrix with the current isolates.

    One row per name in either set, with ``in_matrix``, ``in_current`` and
    ``differs``; the matrix is stale (set it aside and rebuild) when any row
    differs, see ``is_stale``. The comparison is one full outer join on the
    name, so it is spread over the cluster however many isolates there are.
    """
    m = matrix_names.select("isolate").distinct().withColumn("in_matrix", F.lit(True))
    c = current.select("isolate").distinct().withColumn("in_current", F.lit(True))
    both = m.join(c, "isolate", "full").select(
        "isolate", F.coalesce("in_matrix", F.lit(False)).alias("in_matrix"),
        F.coalesce("in_current", F.lit(False)).alias("in_current"))
    return both.withColumn("differs", F.col("in_matrix") != F.col("in_current"))


def is_stale(compared: DataFrame) -> bool:
    """True when some name is in only one of the two sets (stops at the first one)."""
    return compared.where(F.col("differs")).limit(1).count() > 0


# --- jobs over a table folder -------------------------------------------------

def _records(spark, root):
    return contig_records(read_table(spark, root, "contig_seqs"))


def kmer_gene_screen_job(spark: SparkSession, root: str) -> DataFrame:
    return kmer_gene_screen(_records(spark, root), read_table(spark, root, "ref_seqs"))


def kmer_species_vote_job(spark: SparkSession, root: str) -> DataFrame:
    return kmer_species_vote(_records(spark, root), read_table(spark, root, "ref_seqs"))


def read_species_vote_job(spark: SparkSession, root: str) -> DataFrame:
    return read_species_vote(read_table(spark, root, "read_records"), read_table(spark, root, "ref_seqs"))


def sketch_distances_job(spark: SparkSession, root: str) -> DataFrame:
    return sketch_distances(_records(spark, root))


def nearest_isolates_job(spark: SparkSession, root: str) -> DataFrame:
    return nearest_isolates(sketch_distances(_records(spark, root)))


def distance_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return distance_clusters(_records(spark, root))


def sketch_matrix_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """The distance matrix of all isolates with contigs, also written as text below the checkpoint root."""
    isolates = read_table(spark, root, "contig_seqs").select("isolate")
    lines = materialise(sketch_matrix_lines(isolates, sketch_distances(_records(spark, root), isolates=isolates)))
    write_matrix(lines, scratch_path(spark, "sketch_matrix"))
    return lines


def stale_distance_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Names a matrix built from the landed assemblies carries, against the
    manifest's isolates that have a contigs path now."""
    built_from = read_table(spark, root, "contig_seqs").select("isolate")
    current = read_table(spark, root, "isolate_manifest").where(F.col("path_contigs").isNotNull())
    return stale_distance_names(built_from, current.select("isolate"))


# --- reference SQL (DuckDB) -----------------------------------------------------

def _kmer_rows_sql(source: str, cols: str, k: int = DEFAULT_K, piece: int = 512) -> str:
    """Canonical A/C/G/T k-mers (``km``, 0-based ``pos``) of ``s`` for every row of ``source``.

    Sequences are cut into pieces of ``piece`` k-mer starts (k - 1 letters of
    overlap) first: a substring at a far offset of a long text is costly.
    """
    return f"""SELECT {cols}, pos, least(w, reverse(translate(w, 'ACGT', 'TGCA'))) AS km
  FROM (SELECT {cols}, p * {piece} + i - 1 AS pos, substr(ps, i, {k}) AS w
        FROM (SELECT {cols}, p, ps, unnest(generate_series(1, least({piece}, length(ps) - {k - 1}))) AS i
              FROM (SELECT {cols}, p, substr(s, p * {piece} + 1, {piece + k - 1}) AS ps
                    FROM (SELECT *, unnest(generate_series(0, (length(s) - 1) // {piece})) AS p FROM {source}))))
  WHERE length(w) = {k} AND translate(w, 'ACGT', '') = ''"""


_CLEAN_SQL = "upper(replace(replace(seq, chr(13), ''), chr(10), ''))"

_OWNED_KMERS_SQL = f"""
taxa AS (SELECT CAST(split_part(header, '|', 2) AS BIGINT) AS taxid, {_CLEAN_SQL} AS s
         FROM ref_seqs WHERE ref_set = 'taxa'),
taxon_kmers AS (SELECT DISTINCT taxid, km FROM ({_kmer_rows_sql('taxa', 'taxid')})),
owned AS (SELECT km, min(taxid) AS taxid FROM taxon_kmers GROUP BY km HAVING count(DISTINCT taxid) = 1)"""


def _vote_sql(recs: str, key: str, count_name: str) -> str:
    return f"""
WITH {_OWNED_KMERS_SQL},
recs AS ({recs}),
seq_kmers AS (SELECT {key}, km FROM ({_kmer_rows_sql('recs', key)})),
votes AS (SELECT {key}, taxid, count(DISTINCT km) AS votes FROM seq_kmers JOIN owned USING (km) GROUP BY ALL),
assigned AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY votes DESC, taxid) AS rn
                            FROM votes) WHERE rn = 1),
per AS (SELECT r.isolate, a.taxid, count(*) AS n FROM recs r LEFT JOIN assigned a USING ({key}) GROUP BY ALL),
tot AS (SELECT isolate, count(*) AS total FROM recs GROUP BY isolate)
SELECT isolate, taxid, CAST(n AS BIGINT) AS {count_name}, CAST(n AS DOUBLE) * 100.0 / total AS pct
FROM per JOIN tot USING (isolate)
"""


KMER_SPECIES_VOTE_SQL = _vote_sql(
    f"SELECT isolate, file_path, record_no, {_CLEAN_SQL} AS s FROM (SELECT DISTINCT * FROM contig_seqs)",
    "isolate, file_path, record_no", "n_contigs")

READ_SPECIES_VOTE_SQL = _vote_sql(
    f"SELECT isolate, file_path, mate, record_no, read_name, qual, {_CLEAN_SQL} AS s "
    "FROM (SELECT DISTINCT * FROM read_records)",
    "isolate, file_path, mate, record_no, read_name, qual, s", "n_reads")

KMER_GENE_SCREEN_SQL = f"""
WITH genes AS (SELECT ref_set, header, split_part(header, '~~~', 1) AS db, split_part(header, '~~~', 2) AS gene,
                      length(seq) AS glen, {_CLEAN_SQL} AS s
               FROM ref_seqs WHERE ref_set <> 'taxa'),
gene_kmers AS ({_kmer_rows_sql('genes', 'ref_set, header')}),
recs AS (SELECT isolate, {_CLEAN_SQL} AS s FROM (SELECT DISTINCT * FROM contig_seqs)),
isolate_kmers AS (SELECT DISTINCT isolate, km FROM ({_kmer_rows_sql('recs', 'isolate')})),
gene_n AS (SELECT ref_set, header, count(DISTINCT km) AS n FROM gene_kmers GROUP BY ALL),
hits AS (SELECT i.isolate, g.ref_set, g.header, g.pos, g.km FROM gene_kmers g JOIN isolate_kmers i USING (km)),
present AS (SELECT isolate, ref_set, header, count(DISTINCT km) AS c FROM hits GROUP BY ALL),
covered AS (SELECT isolate, ref_set, header, count(DISTINCT pos + j) AS cov
            FROM hits, range(0, {DEFAULT_K}) t(j) GROUP BY ALL),
scored AS (SELECT p.isolate, g.db, g.gene, CAST(p.c AS DOUBLE) / n.n AS containment,
                  CAST(v.cov AS DOUBLE) * 100.0 / g.glen AS coverage
           FROM present p JOIN covered v USING (isolate, ref_set, header) JOIN gene_n n USING (ref_set, header)
           JOIN (SELECT DISTINCT ref_set, header, db, gene, glen FROM genes) g USING (ref_set, header))
SELECT isolate, db, gene, containment, power(containment, 1.0 / {DEFAULT_K}) * 100 AS identity, coverage
FROM (SELECT *, row_number() OVER (PARTITION BY isolate, db, gene ORDER BY containment DESC, coverage DESC) AS rn
      FROM scored WHERE containment >= {DEFAULT_MIN_CONTAINMENT})
WHERE rn = 1
"""

PAIR_JACCARD_SQL = f"""
recs AS (SELECT isolate, {_CLEAN_SQL} AS s FROM (SELECT DISTINCT * FROM contig_seqs)),
kmer_sets AS (SELECT DISTINCT isolate, km FROM ({_kmer_rows_sql('recs', 'isolate')})),
sizes AS (SELECT isolate, count(*) AS n FROM kmer_sets GROUP BY isolate),
shared AS (SELECT x.isolate AS a, y.isolate AS b, count(*) AS i
           FROM kmer_sets x JOIN kmer_sets y ON x.km = y.km AND x.isolate < y.isolate GROUP BY ALL),
jac AS (SELECT a, b, CAST(i AS DOUBLE) / (sa.n + sb.n - i) AS j
        FROM shared JOIN sizes sa ON sa.isolate = a JOIN sizes sb ON sb.isolate = b)"""

DISTANCE_CLUSTERS_SQL = f"""
WITH RECURSIVE {PAIR_JACCARD_SQL},
edges AS (SELECT a, b FROM jac WHERE -ln(2 * j / (1 + j)) / {DEFAULT_K} <= 0.01),
links AS (SELECT a, b FROM edges UNION ALL SELECT b, a FROM edges),
vertices AS (SELECT DISTINCT isolate FROM contig_seqs),
reach(v, r) AS (SELECT isolate, isolate FROM vertices
                UNION SELECT l.b, reach.r FROM reach JOIN links l ON l.a = reach.v),
labels AS (SELECT v AS isolate, min(r) AS cluster_id FROM reach GROUP BY v)
SELECT isolate, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM labels
"""
