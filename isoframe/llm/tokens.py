"""Token ids of texts by a tokenizer file, with each blank-separated part encoded once.

Tokenizers that split a text by pattern before they merge never join a word with
the single space after it. A text may therefore be cut before every space that
stands alone between two other characters, and most parts occur again and again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Bytes of parts remembered before the older half is forgotten, which bounds a task's memory.
MOST_BYTES = 64_000_000
#: What a remembered part takes besides its letters.
PART_BYTES = 200

# Spark keeps all cores busy; threads of the tokenizer library would only wait for each other.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_TWO_BLANKS = re.compile(r"\s\s")

# Latin text, whose letters are all letters to the tokenizers and lower-case to one letter each.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PLAIN = re.compile(rf"[ -~\n{LATIN}]*")
_WORD_PIECES = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{LATIN}]+|[0-9]|[^\s0-9{LATIN}]+")

# Byte-level tokenizers write each byte as a letter: visible ones as themselves, the others from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


def byte_letters(piece: str) -> str:
    """A text as byte-level tokenizers write it."""
    return piece.encode().decode("latin-1").translate(_HIDDEN)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_parts(text: str) -> list[str]:
    """The text cut at lone spaces; every part but the first is preceded by the space cut away."""
    return _LONE_SPACE.split(text) if _TWO_BLANKS.search(text) else text.split(" ")


class PartCache:
    """What ``measure`` says of each part, preceded by its space.

    ``measure`` takes a list of texts. Parts met since the last change of generation
    are kept for one more, so frequent ones are never measured again.
    """

    def __init__(self, measure):
        self.measure, self.young, self.old, self.size = measure, {}, {}, 0

    def of_text(self, text: str) -> list:
        first, *rest = split_parts(text)
        if self.size > MOST_BYTES // 2:
            self.young, self.old, self.size = {}, self.young, 0
        known, old = self.young, self.old
        new = {part for part in rest if part not in known}
        known.update((part, old[part]) for part in new if part in old)
        self.size += sum(PART_BYTES + 4 * len(part) for part in new)
        new = [part for part in new if part not in known]
        if new:
            known.update(zip(new, self.measure([" " + part for part in new])))
        return [*self.measure([first]), *map(known.__getitem__, rest)]


class TextEncoder:
    """``encode(text)``: the ids as little-endian unsigned 32-bit integers.

    Where the tokenizer splits lower-case words as ``_WORD_PIECES`` does, texts of
    plain characters are split here and only their different pieces are merged by the
    library. All other texts go through it part by part.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.model, self.pieces, self.size = tokenizer.model, {}, 0
        self.parts = PartCache(lambda parts: [
            np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])
        probe = "It's  ÀN éx-12 they'LL!?\nwe've"
        split = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(probe) if tokenizer.normalizer else probe)
        self.by_words = [byte_letters(p) for p in _WORD_PIECES.findall(probe.lower())] == [p for p, _ in split]

    def encode(self, text: str) -> bytes:
        if not self.by_words or "<|" in text or not _PLAIN.fullmatch(text):
            return b"".join(self.parts.of_text(text))
        found = _WORD_PIECES.findall(text.lower())
        if self.size > MOST_BYTES // 2:
            self.pieces, self.size = {}, 0
        new = set(found).difference(self.pieces)
        self.size += sum(PART_BYTES + 4 * len(piece) for piece in new)
        for piece in new:
            self.pieces[piece] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(byte_letters(piece))])
        return b"".join(map(self.pieces.__getitem__, found))


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, which later tasks find with its parts learnt."""
    return TextEncoder(path)
