"""SentencePiece BPE encoding by dynamic programming over prefixes, and decoding.

In a BPE model, a sequence of pieces is the encoding of its text if and only if every adjacent pair
is compatible, meaning that the pair's concatenated text encodes to exactly those two pieces. Each
prefix of a text therefore has one possible last token: among the Aho-Corasick matches at its end,
the one compatible with the last token of the preceding text. The last-token table is filled from
left to right, and the token ids are recovered by backtracking.
"""

import functools
import math
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from tallyforge.llm.arrays import Ragged
from tallyforge.llm.tasks import cache_per_worker, make_text_udf, sanitize_text
from tallyforge.llm.tokenizing import TOKEN_ID_DTYPE, FragmentCache
from tallyforge.sources.files import read_bytes

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 17
_PROBE_PIECES = 500


class _MergeState(NamedTuple):
    """One step in a piece's merge history: its first and last symbols and the next merge score."""

    first: str
    last: str
    score: float


class SentencePieceModel:
    """A BPE model with byte fallback. ``sentencepiece`` only loads it and normalises text."""

    def __init__(self, model: bytes):
        self._file = sp = SentencePieceProcessor(model_proto=model)
        pieces = [sp.id_to_piece(token_id) for token_id in range(len(sp))]
        reserved_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        self._ids = {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if not any(is_reserved(token_id) for is_reserved in reserved_checks)
        }
        self._scores = {
            piece: sp.get_score(token_id) for piece, token_id in self._ids.items()
        }
        self._byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(sp.is_byte, self._byte_ids)):
            raise ValueError("the model has no byte fallback")

        self._automaton = ahocorasick.Automaton()
        # A byte pair that occurs in no piece is a safe split point, unless inside a character.
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
            for pair in zip(piece.encode(), piece.encode()[1:]):
                separable[pair] = False
        self._automaton.make_automaton()
        self._separable = separable.ravel()

        self._history = functools.cache(self._merge_history)
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._cache = FragmentCache(functools.partial(map, self._encode_fragment))
        self._surfaces = self._surface_table(len(pieces))

    def encode(
        self, texts: pa.Array, add_bos: bool = True, add_eos: bool = True
    ) -> Ragged:
        """Encode each text as token ids."""
        normalized = [
            self._file.normalize(text) if text else "" for text in texts.to_pylist()
        ]
        utf8 = Ragged.from_binary(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(utf8.values), bool)
        is_boundary[1:] = self._separable[
            utf8.values[:-1].astype(np.uint16) << 8 | utf8.values[1:]
        ]
        ids = self._cache.encode(utf8, is_boundary)
        ids = ids.prepend(self._file.bos_id()) if add_bos else ids
        return ids.append(self._file.eos_id()) if add_eos else ids

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        surfaces = Ragged.from_binary(self._surfaces.take(ids.values))
        utf8 = Ragged(surfaces.values, surfaces.offsets[ids.offsets])
        first_token_indices = (
            np.searchsorted(surfaces.offsets, utf8.offsets[:-1], side="right") - 1
        )
        adds_dummy_prefix = self._file.normalize("a").startswith(_SPACE_MARKER)
        texts = []
        for data, first_index in zip(utf8.rows(), first_token_indices):
            if (
                len(data)
                and adds_dummy_prefix
                and self._opens_word(int(ids.values[first_index]))
            ):
                data = data[1:]
            texts.append(_decode_utf8_lenient(data.tobytes()))
        return pa.array(texts, pa.string())

    def check_kind(self) -> None:
        """Raise ValueError if the model does not follow BPE merges, e.g. a unigram model."""
        # User-defined symbols bypass merging and have no score.
        unscored = [piece for piece, score in self._scores.items() if not score]
        probe = "".join(
            unscored + list(self._ids)[:: len(self._ids) // _PROBE_PIECES + 1]
        )
        if self.encode(
            pa.array([probe]), False, False
        ).values.tolist() != self._file.encode(probe):
            raise ValueError("the model is not of the merge type")

    def _encode_fragment(self, text: str) -> list[int]:
        # Where no piece matches, the last token defaults to the character itself.
        last_token = ["", *text]
        filled_pos, is_compatible = -1, self._compatible
        for pos, piece in self._automaton.iter(text):
            if pos != filled_pos and is_compatible(
                last_token[pos + 1 - len(piece)], piece
            ):
                last_token[pos + 1], filled_pos = piece, pos
        reversed_ids, stop = [], len(text)
        while stop:
            piece = last_token[stop]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
            stop -= len(piece)
        return reversed_ids[::-1]

    def _merge_history(self, piece: str) -> list[_MergeState]:
        """Return the merge states that build a piece, or an empty list if it is unreachable."""
        symbols, states = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, _NO_MERGE_SCORE)
                for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == _NO_MERGE_SCORE:
                return []
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*states, _MergeState(piece, piece, _NO_MERGE_SCORE)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay two adjacent pieces' merges and return True if none crosses their boundary.

        The highest-scoring pair merges first, with ties going to the leftmost pair.
        """
        left_history = self._history(left)
        right_history = self._history(right)
        if not left_history or not right_history:
            return bool(right_history)
        left_index = right_index = 0
        while True:
            left_state = left_history[left_index]
            right_state = right_history[right_index]
            boundary_score = self._scores.get(
                left_state.last + right_state.first, _NO_MERGE_SCORE
            )
            if (
                boundary_score > left_state.score
                and boundary_score >= right_state.score
            ):
                return False
            if left_state.score < right_state.score:
                right_index += 1
            elif left_state.score > _NO_MERGE_SCORE:
                left_index += 1
            else:
                return True

    def _surface_table(self, vocab_size: int) -> pa.Array:
        surfaces = [b""] * vocab_size
        surfaces[self._file.unk_id()] = self._file.decode(
            [self._file.unk_id()]
        ).encode()
        for piece, token_id in self._ids.items():
            surfaces[token_id] = piece.replace(_SPACE_MARKER, " ").encode()
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte])
        return pa.array(surfaces, pa.large_binary())

    def _opens_word(self, token_id: int) -> bool:
        return self._file.id_to_piece(token_id).startswith(_SPACE_MARKER)


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return escaped.translate(dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD))


class SentencePieceTokenizer:
    """Column functions that encode and decode with one SentencePiece model, without a shuffle.

    Token ids are packed into binary values as little-endian unsigned 32-bit integers. Rows are
    processed independently, so ties, duplicate rows, extra columns and empty DataFrames need no
    special handling. Texts of any length are encoded without truncation, in linear time.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        model = read_bytes(spark, model_path)
        SentencePieceModel(model).check_kind()
        self._model = cache_per_worker(spark, SentencePieceModel, model)

    def encode(
        self, text: Column | str, add_bos: bool = True, add_eos: bool = True
    ) -> Column:
        """Encode text as token ids. Null or empty text yields only the requested BOS/EOS ids."""
        get_model = self._model
        encode_udf = make_text_udf(
            lambda texts: get_model().encode(texts, add_bos, add_eos).to_binary(),
            "binary",
        )
        return encode_udf(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null yields an empty string; an out-of-range id is an error."""
        get_model = self._model
        decode_udf = make_text_udf(
            lambda packed: get_model().decode(
                Ragged.from_binary(packed, TOKEN_ID_DTYPE)
            ),
            "string",
        )
        return decode_udf(coalesce(ids, lit(b"")))

    def round_trip(
        self, text: Column | str, add_bos: bool = True, add_eos: bool = True
    ) -> Column:
        """Encode and decode in a single Python UDF, returning an (``ids``, ``decoded``) struct."""
        get_model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_model().encode(texts, add_bos, add_eos)
            fields = [ids.to_binary(), get_model().decode(ids)]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return make_text_udf(encode_and_decode, "ids binary, decoded string")(
            sanitize_text(text)
        )
