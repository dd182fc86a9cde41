"""Batch tokenization that encodes each distinct text fragment only once.

A tokenizer never merges characters across certain boundaries, such as the start of a word. Texts
are split at those boundaries, and the fragments' token ids are cached and concatenated. The result
is identical to encoding each full text, at a fraction of the cost.
"""

import array
import json
import os
import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyforge.llm.arrays import Ragged
from tallyforge.llm.hashing import hash_spans
from tallyforge.llm.tasks import cache_per_worker
from tallyforge.sources.files import read_bytes

TOKEN_ID_DTYPE = "<u4"

_REMEMBERED_BYTES = 64 << 20
_SLOT_BITS = 22
_ENCODE_BATCH_SIZE = 512

# Tokenizer pipeline steps that are known to process each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


class _EntryBuffer:
    """A growable buffer of binary values addressed by index. Entry 0 is empty."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array.array("q", [0, 0])

    @property
    def count(self) -> int:
        return len(self._offsets) - 1

    @property
    def size(self) -> int:
        return len(self._data) + self._offsets.itemsize * self.count

    def extend(self, rows: Ragged) -> None:
        end_offsets = len(self._data) + rows.offsets[1:] * rows.values.itemsize
        self._offsets.frombytes(end_offsets.tobytes())
        self._data += rows.values.tobytes()

    def keep(self, count: int) -> None:
        del self._data[self._offsets[count] :], self._offsets[count + 1 :]

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers).take(
            indices
        )


class FragmentCache:
    """A size-bounded cache of token ids per fragment, wrapping an encoding function.

    Entries are stored in flat buffers, which use a quarter of the memory of a dict. Each
    fragment hashes to a single entry, which is a cache hit only if the bytes match.
    """

    def __init__(self, encode_fn: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode_fn
        self._entry_by_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._fragments = _EntryBuffer()
        self._ids = _EntryBuffer()

    def encode(self, texts: Ragged, split_mask: np.ndarray) -> Ragged:
        """Return each text's token ids, splitting before every byte flagged in ``split_mask``."""
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.offsets] = True
        fragments = Ragged(texts.values, np.flatnonzero(is_boundary))
        dict_array = fragments.to_binary().dictionary_encode()
        ids = Ragged.from_binary(
            self._look_up(dict_array.dictionary).take(dict_array.indices),
            TOKEN_ID_DTYPE,
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(fragments.offsets, texts.offsets)]
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        while self._fragments.size + self._ids.size > _REMEMBERED_BYTES:
            # Evict the newer half: the fragments seen first tend to be the most frequent.
            num_retained = self._fragments.count // 2
            self._fragments.keep(num_retained)
            self._ids.keep(num_retained)
            self._entry_by_slot[self._entry_by_slot >= num_retained] = 0
        flat = Ragged.from_binary(fragments)
        slots = (
            hash_spans(flat.values, flat.offsets[:-1], flat.lengths) >> 64 - _SLOT_BITS
        )
        entry_indices = self._entry_by_slot[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._fragments.take(entry_indices), fragments)
        )
        for start in range(0, len(misses), _ENCODE_BATCH_SIZE):
            batch_indices = misses[start : start + _ENCODE_BATCH_SIZE]
            entry_indices[batch_indices] = self._add(fragments.take(batch_indices))
        self._entry_by_slot[slots[misses]] = entry_indices[misses]
        return self._ids.take(entry_indices)

    def _add(self, fragments: pa.Array) -> np.ndarray:
        values, offsets = array.array("I"), [0]
        for ids in self._encode([text.decode() for text in np.asarray(fragments)]):
            values.fromlist(ids)
            offsets.append(len(values))
        self._ids.extend(Ragged(np.asarray(values, TOKEN_ID_DTYPE), np.array(offsets)))
        self._fragments.extend(Ragged.from_binary(fragments))
        return np.arange(self._ids.count - len(fragments), self._ids.count)


class TextEncoder:
    """Encode texts with a ``tokenizers`` file, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        added_lead_bytes = bytes(
            token["content"].encode()[0] for token in settings["added_tokens"]
        )
        self._opens_word = ~_make_byte_mask(_WHITESPACE_LEAD_BYTES + added_lead_bytes)
        self._is_letter = _make_byte_mask(string.ascii_letters.encode())
        self._by_word = self._works_by_word(settings)
        self._cache = FragmentCache(self._encode_fragments)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids. Texts are not split for unrecognized tokenizer types."""
        flat = Ragged.from_binary(texts)
        split_mask = (
            self._begins(flat) if self._by_word else np.zeros(len(flat.values), bool)
        )
        return self._cache.encode(flat, split_mask)

    def _encode_fragments(self, fragments: list[str]) -> Iterable[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            fragments, add_special_tokens=False
        )
        return (encoding.ids for encoding in encodings)

    def _begins(self, texts: Ragged) -> np.ndarray:
        """Flag split points: the last space/newline before a word, a period/comma after a letter."""
        data = texts.values
        split_mask = np.zeros(len(data), bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        split_mask[spaces] = self._opens_word[data[spaces + 1]]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        split_mask[before_punctuation + 1] = self._is_letter[data[before_punctuation]]
        # Never split at a text's last byte, since the next byte belongs to a different text.
        split_mask[texts.offsets[texts.offsets > 0] - 1] = False
        return split_mask

    def _works_by_word(self, settings: dict) -> bool:
        normalizers = _get_pipeline_steps(settings["normalizer"], "normalizers")
        pre_tokenizers = _get_pipeline_steps(settings["pre_tokenizer"], "pretokenizers")
        return (
            all(_matches_any_config(step, _WORD_NORMALIZERS) for step in normalizers)
            and any(
                _matches_any_config(step, _WORD_PRE_TOKENIZERS)
                for step in pre_tokenizers[:1]
            )
            and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
            and not settings["model"].get("dropout")
            and not any(map(self._reaches_across_cuts, settings["added_tokens"]))
        )

    def _reaches_across_cuts(self, token: dict) -> bool:
        content = token["content"]
        context_sensitive = any(
            map(token.get, ("lstrip", "rstrip", "single_word", "normalized"))
        )
        return (
            context_sensitive
            or content.split() != [content]
            or "." in content
            or "," in content
        )


def load_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Read a ``tokenizers`` file and return a getter for the encoder cached on each worker."""
    return cache_per_worker(spark, TextEncoder, read_bytes(spark, path).decode())


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _get_pipeline_steps(section: dict | None, steps_key: str) -> list[dict]:
    return [] if section is None else section.get(steps_key, [section])


def _matches_any_config(step: dict, configs: Sequence[dict]) -> bool:
    return any(
        all(step.get(key) == value for key, value in config.items())
        for config in configs
    )
