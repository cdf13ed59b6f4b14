"""Turning texts into token ids with a tokenizer of the ``tokenizers`` library.

Byte-pair tokenizers first split a text into words and never merge across them. So the texts of a
batch are cut at such places, the library encodes each distinct fragment once, and the ids are
gathered back into place. They are the ids of the whole text, at a fraction of the cost.
"""

from __future__ import annotations

import os
import string
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farehouse.llm.batches import to_flat_bytes, from_flat_bytes

CACHED_FRAGMENTS = 400_000
CACHED_FRAGMENT_BYTES = 48
FRAGMENTS_PER_LINE = 24

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = "It's a test,  of 12 345 cuts.\n\nÉté à  Köln ... end.Next,word !\nO'Neil said no.\t \n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which travels with the tasks, and the id that ends a document."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Read the file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null ``texts`` end to end, and the offsets at which each text starts and the last ends.

        Each text is followed by :attr:`end_id`; the tokenizer adds no special tokens of its own. Like the
        library, it reads the name of a special token inside a text as that token.
        """
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    """A tokenizer with a bounded memory of the fragments that it has seen."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        # A tokenizer that looks across words, or marks the start of a text, gets whole texts instead.
        self._cuts_words = True
        whole = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_words = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == whole

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_flat_bytes(texts)
        is_cut = self._may_cut(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        fragments = from_flat_bytes(data, cuts).dictionary_encode()
        ids, id_offsets = to_flat_bytes(
            self._encode_distinct(fragments.dictionary).take(fragments.indices)
        )
        return ids.view(np.uint32), id_offsets[np.searchsorted(cuts, offsets)] // 4

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        allowed = np.zeros(len(data) + 1, bool)
        allowed[_find_word_ends(data)] = self._cuts_words
        return allowed

    def _encode_distinct(self, distinct: pa.Array) -> pa.Array:
        """The packed ids of each fragment, from memory where possible."""
        while len(self._known) > CACHED_FRAGMENTS:
            # The latest go first: frequent words tend to be met early.
            self._known.popitem()
        encoded = pa.array(
            list(map(self._known.get, distinct.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        if not encoded.null_count:
            return encoded
        unseen = distinct.filter(encoded.is_null())
        fresh = self._encode_unseen(unseen)
        short = pc.less_equal(pc.binary_length(unseen), CACHED_FRAGMENT_BYTES)
        self._known.update(
            zip(
                *(
                    side.filter(short).to_numpy(zero_copy_only=False)
                    for side in (unseen, fresh)
                )
            )
        )
        return pc.replace_with_mask(encoded, encoded.is_null(), fresh)

    def _encode_unseen(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments joined into short lines, which halves the library's time, and part them by offsets."""
        data, offsets = to_flat_bytes(fragments)
        texts = [
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        starts = np.cumsum([0, *map(len, texts)])
        is_break = ~self._may_cut(data)[offsets]
        is_break[::FRAGMENTS_PER_LINE] = is_break[-1] = True
        breaks = np.flatnonzero(is_break)
        ids, places, counts = array("I"), array("q"), []
        for first, last in pairwise(breaks.tolist()):
            line = self._tokenizer.encode(
                "".join(texts[first:last]), add_special_tokens=False
            )
            ids.fromlist(line.ids)
            places.fromlist([start for start, _ in line.offsets])
            counts.append(len(line))
        line_start, line_end = (
            np.repeat(starts[ends], counts) for ends in (breaks[:-1], breaks[1:])
        )
        ids_before = np.searchsorted(
            np.minimum(line_start + places, line_end - 1), starts
        )
        return from_flat_bytes(np.array(ids, np.uint32), 4 * ids_before)


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Where in UTF-8 a space or line break follows a visible character, or a comma or full stop a letter."""
    gaps = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last, lead = data[gaps - 1], data[gaps - 2]
    # Lead bytes C3 to DF start the characters U+00C0 to U+07FF, none of which is white space.
    visible = ((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    marks = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    return np.concatenate([gaps[visible], marks[_IS_LETTER[data[marks - 1]]]])
