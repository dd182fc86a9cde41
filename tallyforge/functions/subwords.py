"""WordPiece tokenisation and fixed-length encoder inputs."""

import functools
import re
import unicodedata
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    least,
    lit,
    regexp_extract_all,
    size,
)

from tallyforge.sources.vocabulary import (
    CLS,
    CONTINUATION_PREFIX,
    MAX_WORD_LENGTH,
    PAD,
    SEP,
    SPECIAL_TOKENS,
    UNK,
    Vocabulary,
)

MAX_LENGTH = 25

# CJK ideograph blocks. Each ideograph, like each punctuation mark, is treated as a separate word.
_CJK_RANGES = (
    r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{20000}-\x{2A6DF}\x{2A700}-\x{2CEAF}\x{2F800}-\x{2FA1F}"
)
_STANDALONE_CHARS = rf"\p{{Punct}}\p{{P}}{_CJK_RANGES}"
_WORD_PATTERN = "|".join(
    [
        rf"(?:\p{{Alnum}}++|[^ \t\n\r\p{{Z}}{_STANDALONE_CHARS}])++",
        *map(re.escape, SPECIAL_TOKENS),
        rf"(?! )[{_STANDALONE_CHARS}]",
    ]
)


def _is_visible(character: str) -> bool:
    return character != "�" and unicodedata.category(character) not in (
        "Cc",
        "Cf",
        "Co",
    )


def cut_word(word: str, ids: Mapping[str, int]) -> list[int]:
    """Encode a word as token ids by greedy longest-prefix matching, falling back to ``[UNK]``."""
    remaining = word if word.isalnum() else "".join(filter(_is_visible, word))
    if len(remaining) > MAX_WORD_LENGTH:
        return [ids[UNK]]
    token_ids = []
    while remaining:
        prefix = CONTINUATION_PREFIX if token_ids else ""
        length = next(
            (n for n in range(len(remaining), 0, -1) if prefix + remaining[:n] in ids),
            0,
        )
        if not length:
            return [ids[UNK]]
        token_ids.append(ids[prefix + remaining[:length]])
        remaining = remaining[length:]
    return token_ids


def piece_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as WordPiece ids without truncating or adding special tokens.

    Null text returns an empty array. Case and accents are preserved, and special tokens are never
    split, wherever they occur. Spark splits the text into words; Python tokenises only the distinct
    words in each Arrow batch and keeps the results in an LRU cache.
    """
    broadcast_ids = vocabulary.table.sparkSession.sparkContext.broadcast(vocabulary.ids)

    @arrow_udf("array<bigint>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = functools.lru_cache(1 << 18)(
            functools.partial(cut_word, ids=broadcast_ids.value)
        )
        for batch in batches:
            words = batch.values.dictionary_encode()
            encoded = pa.array(
                map(encode, words.dictionary.to_pylist()), pa.list_(pa.int64())
            )
            token_ids = encoded.take(words.indices)
            yield pa.ListArray.from_arrays(
                token_ids.offsets.take(batch.offsets), token_ids.values
            )

    return encode_words(
        regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)
    )


def build_model_inputs(
    token_ids: Column, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> dict[str, Column]:
    """Build ``input_ids``, ``token_type_ids`` and ``attention_mask`` of length ``max_length``.

    The ids are ``[CLS]``, the truncated tokens, ``[SEP]`` and padding; the mask is 0 on padding.
    """
    if max_length < 2:
        raise ValueError(
            "max_length must leave room for the opening and closing tokens"
        )
    cls_id, sep_id, pad_id = (
        lit(vocabulary.ids[t]).cast("bigint") for t in (CLS, SEP, PAD)
    )
    seq_len = least(size(token_ids) + 2, lit(max_length))
    pad_len = max_length - seq_len
    truncated = F.slice(token_ids, 1, max_length - 2)
    return {
        "input_ids": concat(
            array(cls_id), truncated, array(sep_id), array_repeat(pad_id, pad_len)
        ),
        "token_type_ids": array_repeat(lit(0), max_length),
        "attention_mask": concat(
            array_repeat(lit(1), seq_len), array_repeat(lit(0), pad_len)
        ),
    }
