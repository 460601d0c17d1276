"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are pre-tokenized at boundaries that no token can span, and only
pieces missing from a fixed-size cache are sent to the tokenizer. The ids match those from encoding whole texts.
"""

import os
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fenceline.llm.text import GOLDEN_RATIO, SPACE, Texts, lengths_to_offsets, ranges

_SLOT_BITS = 21
_PIECE_BYTES, _PIECE_IDS = 15, 7

# The characters that represent a space in byte-level and SentencePiece vocabularies.
_SPACE_MARKERS = ("Ġ", "▁")

# If pre-tokenization changes the ids of these texts, the encoder falls back to encoding whole texts.
_PROBE_TEXTS = [
    "It's 12.5 km, they said.\n\n  Don't go... e.g., ÉTÉ, Σ. of the  \tend\r\n x ",
    " a  b\nc,d-e!",
    "",
]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token id.

    With ``literal_specials``, special tokens that appear in a text are encoded as ordinary text.
    """

    definition: str
    end_id: int
    literal_specials: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        literal_specials: bool = False,
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder`` (default: ``TOKENIZER_DIR``). Executors do not need the file."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, literal_specials)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.literal_specials
        return tokenizer

    def id_type(self) -> np.dtype:
        """Return the smallest little-endian dtype (16 or 32 bits) that fits every token id."""
        return _get_token_id_dtype(self.tokenizer(), self.end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offset of each text."""
        return self._encoder.encode(texts)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the vocabulary. Workers reuse its token cache across tasks and free it when another job runs."""
        return spark.sparkContext.broadcast(replace(self))

    @cached_property
    def _encoder(self) -> "_Encoder":
        # Spark already provides the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _Encoder(self.tokenizer(), self.end_id)


class _Encoder:
    """A tokenizer with a token cache. Slots store each piece's exact bytes, so hash collisions never change an id."""

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer = tokenizer
        self.end_id = end_id
        self.id_type = _get_token_id_dtype(tokenizer, end_id)
        self.keys = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self.entries = np.zeros((1 << _SLOT_BITS, _PIECE_IDS + 1), self.id_type)
        self.word_suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.at_word_edge = self._word_edges()
        self.can_cut = np.array_equal(
            self._in_pieces(Texts.of(pa.array(_PROBE_TEXTS)))[0],
            self._ask(_PROBE_TEXTS)[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = (
            self._in_pieces(Texts.of(texts))
            if self.can_cut
            else self._ask(texts.fill_null("").to_pylist())
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _word_edges(self) -> np.ndarray:
        """Return a mask of the ids that end a word or, if there is no end-of-word suffix, start with a space."""
        vocabulary = self.tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            is_boundary[token_id] = (
                token.endswith(self.word_suffix)
                if self.word_suffix
                else token.startswith(_SPACE_MARKERS)
            )
        return is_boundary

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return (
            np.fromiter(chain.from_iterable(id_lists), self.id_type, offsets[-1]),
            offsets,
        )

    def _ask_pieces(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        content = data.tobytes()
        bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        return self._ask([content[start:end].decode() for start, end in bounds])

    def _ask_words(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as a single text, which halves the cost, then split the ids at word boundaries."""
        ids, _ = self._ask([data[ranges(starts, lengths)].tobytes().decode()])
        boundaries = np.flatnonzero(self.at_word_edge[ids])
        if len(boundaries) != len(starts):
            return self._ask_pieces(data, starts, lengths)
        return ids, (
            np.append(0, boundaries + 1)
            if self.word_suffix
            else np.append(boundaries, len(ids))
        )

    def _in_pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths, first_pieces = _pretokenize(texts)
        heads = texts.cells(starts, lengths)
        tails = np.minimum(lengths, 255).view(np.uint64) << 56
        long_pieces = np.flatnonzero(lengths > 8)
        tails[long_pieces] |= texts.cells(
            starts[long_pieces] + 8, np.minimum(lengths[long_pieces], _PIECE_BYTES) - 8
        )
        slots = (
            (heads ^ (heads >> 29) ^ tails * GOLDEN_RATIO) * GOLDEN_RATIO
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        keys = self.keys.take(slots, axis=0)
        entries = self.entries.take(slots, axis=0)

        misses = np.flatnonzero((keys[:, 0] != heads) | (keys[:, 1] != tails))
        is_plain_word = _build_plain_word_mask(
            texts.data, starts[misses], lengths[misses]
        )
        words = misses[is_plain_word]
        others = misses[~is_plain_word]
        word_ids, word_offsets = self._ask_words(
            texts.data, starts[words], lengths[words]
        )
        other_ids, other_offsets = self._ask_pieces(
            texts.data, starts[others], lengths[others]
        )
        misses = np.concatenate([words, others])
        miss_ids = np.concatenate([word_ids, other_ids])
        miss_offsets = np.concatenate([word_offsets, other_offsets[1:] + len(word_ids)])
        self._remember(
            slots[misses],
            np.column_stack([heads[misses], tails[misses]]),
            lengths[misses],
            miss_ids,
            miss_offsets,
        )

        counts = entries[:, -1].astype(np.int64)
        id_starts = np.arange(0, entries.size, _PIECE_IDS + 1)
        counts[misses], id_starts[misses] = (
            np.diff(miss_offsets),
            entries.size + miss_offsets[:-1],
        )
        ids = np.concatenate([entries.ravel(), miss_ids]).take(
            ranges(id_starts, counts)
        )
        return ids, lengths_to_offsets(counts)[first_pieces]

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        counts = np.diff(offsets)
        cacheable = np.flatnonzero((lengths <= _PIECE_BYTES) & (counts <= _PIECE_IDS))
        unique_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        entries = np.pad(ids, (0, _PIECE_IDS + 1))[
            offsets[selected, None] + np.arange(_PIECE_IDS + 1)
        ]
        entries[:, -1] = counts[selected]
        self.keys[unique_slots], self.entries[unique_slots] = keys[selected], entries


def _get_token_id_dtype(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    return np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )


def _build_letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII and Latin-1 letter bytes. The latter share the UTF-8 lead byte C3 only with × and ÷."""
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    lead_indices = np.flatnonzero(data == 0xC3)
    lead_indices = lead_indices[data[lead_indices + 1] | 32 != 0xB7]
    is_letter[lead_indices] = is_letter[lead_indices + 1] = True
    return is_letter


def _build_plain_word_mask(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the pieces that consist of a space followed by letters."""
    letter_counts = np.diff(
        lengths_to_offsets(_build_letter_mask(data[ranges(starts, lengths)]))[
            lengths_to_offsets(lengths)
        ]
    )
    return (
        (data[starts] == SPACE) & (letter_counts > 0) & (letter_counts == lengths - 1)
    )


def _pretokenize(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of every piece, and the index of each text's first piece.

    Texts are split before a space or newline not preceded by whitespace, and between a letter and punctuation.
    """
    data = texts.data
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    follows_non_whitespace = (
        (prev1 > SPACE) & (prev2 != 0xC2) & (prev3 - np.uint8(0xE1) > 2)
    )
    is_piece_start = ((data == SPACE) | (data == ord("\n"))) & follows_non_whitespace
    is_punctuation = (data >= ord("!")) & (data <= ord(".")) & (data != ord("'"))
    is_piece_start[1:] |= is_punctuation[1:] & _build_letter_mask(data)[:-1]
    is_piece_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_piece_start)
    lengths = np.diff(starts, append=len(data))
    first_pieces = np.searchsorted(starts, texts.offsets)
    lengths[first_pieces[1:] - 1] -= 1
    return starts, lengths, first_pieces
