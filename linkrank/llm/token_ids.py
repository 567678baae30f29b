"""Byte-level BPE ids of whole texts through the ``tokenizers`` library.

Byte-level BPE always splits a text before a space that follows a non-blank
character, so the piece that begins there has the same ids wherever it stands.
Texts repeat most of their words: an encoder cuts a batch at those spaces, asks
the library once for each distinct piece that it hasn't met lately, and puts the
ids together with array operations. The result equals encoding each whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The id after the last token of every document.
END_ID = 0
# Pieces that one worker remembers (about 150 bytes each).
MAX_KNOWN = 600_000
# Characters encoded at once; bounds the memory of a batch.
CHARS_AT_ONCE = 8_000_000
# A blank character before a space, where pieces would depend on one another.
_BLANK_BEFORE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] |^ | $|[\s\x0b\x1c-\x1f\x{85}\p{Z}]$"


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of the vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + length`` of every span, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """``document, code`` of every word, and the distinct words that the codes stand for."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = split.flatten().dictionary_encode()
    documents = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    return documents, coded.indices.to_numpy(), coded.dictionary.to_pylist()


class Encoder:
    """Encodes batches of texts to arrays of unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # A text that spells out a special token holds ordinary characters.
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._known: dict[str, bytes] = {}

    def direct(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as the library gives them."""
        return [np.array(e.ids, dtype="<u4")
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _after_space(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces, each with a space before it. A token that opens with
        a space begins the next piece, so many share one call."""
        out: dict[str, bytes] = {}
        for at in range(0, len(pieces), 5000):
            some = pieces[at:at + 5000]
            ids = self.direct([" " + " ".join(some)])[0]
            cuts = (np.flatnonzero(self._opens[ids]) * 4).tolist()
            raw = ids.tobytes()
            out.update(zip(some, map(raw.__getitem__, map(slice, cuts, [*cuts[1:], len(raw)]))))
        return out

    def _regular(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of texts in which no space follows a blank character or the start."""
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        codes, pieces = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        ids = list(map(self._known.get, pieces))
        new = self._after_space([p for p, known in zip(pieces, ids) if known is None])
        ids = [new[p] if known is None else known for p, known in zip(pieces, ids)]
        if len(self._known) + len(new) <= MAX_KNOWN:
            self._known.update(new)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(ids), "<u4")
        # The first piece of a text has no space before it.
        heads = self.direct([pieces[c] for c in codes[bounds[:-1]]])
        rest = flat[_spans(starts[codes], lengths[codes])]
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        return [np.concatenate([head, rest[ends[a + 1]:ends[b]]])
                for head, a, b in zip(heads, bounds[:-1], bounds[1:])]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        out: list[np.ndarray] = []
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // CHARS_AT_ONCE
        for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
            part = texts.slice(group[0], len(group)) if len(group) else texts
            odd = pc.match_substring_regex(part, _BLANK_BEFORE_SPACE)
            plain = iter(self._regular(part.filter(pc.invert(odd))))
            other = iter(self.direct(part.filter(odd).to_pylist()))
            out += [next(other if o else plain) for o in odd.to_pylist()]
        return out


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a vocabulary file; kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
