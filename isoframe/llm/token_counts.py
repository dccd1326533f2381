"""Exact token counts of every prefix of a text, for tokenizers of byte-level BPE.

Within a pre-token, the tokens of a prefix are the tokens of a shorter prefix
followed by one more token. That last token is the only one that merging leaves
alone beside the one before it. ``PrefixCounter`` finds it for every prefix in
one pass, so the count at each prefix is one more than a count already known.
Stored counts then answer how many tokens a cut text has, or how much text fits a
budget, without encoding anything again.

Only the end of a prefix can split otherwise than the whole text does: white space
at the end is one pre-token, and a contraction may be incomplete. Both are counted
as they stand at the end of a text.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isoframe.llm.tokens import LATIN, MOST_BYTES, PartCache, byte_letters, tokenizer_path
from isoframe.llm.words import row_slices
from isoframe.sources.tables import table_path

#: A context window in tokens, beyond which a document needs cutting.
TOKEN_LIMIT = 1024

#: What a remembered pre-token takes besides its letters and their steps.
PIECE_BYTES = 130
#: Pairs of neighbouring tokens remembered before all are forgotten, which bounds a task's memory.
MOST_PAIRS = 300_000

_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Texts of these characters are split here as the tokenizer splits them, which is faster.
_PLAIN = re.compile(rf"[ -~\n{LATIN}]*")
_PRE_TOKENS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+")
_BLANKS = re.compile(r"[^\S\x1c-\x1f]{2,}")


class Remembered(dict):
    """Steps of pre-tokens, worked out when first asked for.

    Those asked for since the last change of generation are kept for one more.
    """

    def __init__(self, steps):
        super().__init__()
        self.steps, self.old, self.size = steps, {}, 0

    def __missing__(self, piece: str) -> bytes:
        if self.size > MOST_BYTES:
            self.old, self.size = dict(self), 0
            self.clear()
        self.size += PIECE_BYTES + 5 * len(piece)
        self[piece] = steps = self.old.get(piece) or self.steps(piece)
        return steps


class PrefixCounter:
    """Token counts by one tokenizer file (byte-level BPE, no normaliser)."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.model, self.split = tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
        self.vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(sorted(special, key=len, reverse=True)) + ")" if special else r"(?!)()")
        self.follows: dict[tuple[str, str], bool] = {}
        self.pieces = Remembered(self._piece_steps)
        self.parts = PartCache(lambda parts: map(self._part_steps, parts))

    def _stays(self, before: str, token: str) -> bool:
        """Whether merging leaves ``token`` as it is after the token ``before`` (or alone)."""
        if len(self.follows) >= MOST_PAIRS:
            self.follows.clear()
        merged = [t.value for t in self.model.tokenize(before + token)]
        stays = self.follows[before, token] = merged == [t for t in (before, token) if t]
        return stays

    def piece_counts(self, piece: str) -> list[int]:
        """Token count of each prefix of a pre-token, written one character per byte."""
        counts, last = [0], [""]
        vocabulary, follows = self.vocabulary, self.follows
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in vocabulary:
                    stays = follows.get((last[start], token))
                    if stays or stays is None and self._stays(last[start], token):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        return counts

    def _piece_steps(self, piece: str) -> bytes:
        """By how much each character of a pre-token changes the count, as 32-bit integers."""
        counts = self.piece_counts(byte_letters(piece))
        if piece in _LONG_CONTRACTIONS:    # its first two characters alone are two pre-tokens
            counts[2] = 2
        if not piece.isascii():
            counts = [counts[end] for end in accumulate((len(char.encode()) for char in piece), initial=0)]
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _plain_steps(self, text: str) -> np.ndarray:
        """The steps of a text without special tokens."""
        if _PLAIN.fullmatch(text):
            pieces = _PRE_TOKENS.findall(text)
        else:
            pieces = [text[first:last] for _, (first, last) in self.split(text)]
        steps = np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), "<i4").copy()
        for blanks in _BLANKS.finditer(text):    # at the end of a text they are one pre-token
            first, last = blanks.span()
            change = np.frombuffer(self.pieces[blanks[0]], "<i4").sum() - steps[first:last].sum()
            steps[last - 1] += change
            if last < len(text):
                steps[last] -= change
        return steps

    def _part_steps(self, text: str) -> bytes:
        plain, *others = self.special.split(text)
        steps = [self._plain_steps(plain)]
        for token, after in zip(others[::2], others[1::2]):
            # A special token is one token once it is whole, ordinary text until then.
            before = self._plain_steps(plain).sum()
            partial = [self._plain_steps(plain + token[:i]).sum() - before for i in range(1, len(token))]
            steps += [np.diff([0, *partial, 1]), self._plain_steps(after)]
            plain = after
        return np.concatenate(steps).astype("<i4").tobytes()

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2, ... characters, as if the text ended there."""
        if _PLAIN.fullmatch(text) and not self.special.search(text):
            steps = self._plain_steps(text)
        else:
            steps = np.frombuffer(b"".join(self.parts.of_text(text)), "<i4")
        return np.concatenate([[0], np.cumsum(steps)]).astype(np.int32)


@lru_cache(maxsize=1)
def shared_counter(path: str) -> PrefixCounter:
    """One counter per worker process, which later tasks find with its parts learnt."""
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer_path: str, prefixes: bool = False, budget: int | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    With a ``budget``, ``fitting_chars`` is the length of the longest prefix of at most
    so many tokens. With ``prefixes``, ``prefix_tokens`` holds the count at every prefix,
    from no character to all, so that later questions need no tokenizer. A null text
    counts as empty; repeated rows stay repeated. A very long text takes 4 bytes a
    character while it is counted.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes BIGINT, n_tokens BIGINT"
    schema += ", fitting_chars BIGINT" if budget is not None else ""
    schema += ", prefix_tokens ARRAY<INT>" if prefixes else ""

    def count(batches):
        counter = shared_counter(tokenizer_path)
        for batch in batches:
            for first, last in row_slices(batch.column(1)):
                texts = [text or "" for text in batch.column(1).slice(first, last - first).to_pylist()]
                counts = [counter.prefix_counts(text) for text in texts]
                columns = [[len(text.encode()) for text in texts], [c[-1] for c in counts]]
                if budget is not None:
                    columns.append([np.flatnonzero(c <= budget)[-1] for c in counts])
                arrays = [batch.column(0).slice(first, last - first), *(pa.array(c, pa.int64()) for c in columns)]
                if prefixes:
                    arrays.append(pa.array(counts, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def characters_within(budget: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """Length of the longest prefix of at most ``budget`` tokens, from stored counts."""
    fits = F.transform(F.reverse(prefix_tokens), lambda n: n <= budget)
    return F.size(prefix_tokens) - F.array_position(fits, True)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, whether it exceeds the context window, and how much of it fits."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    docs = spark.read.parquet(table_path(root, "documents"))
    counts = token_counts(docs, path, budget=TOKEN_LIMIT)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fitting_chars")
