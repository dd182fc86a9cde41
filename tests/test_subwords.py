"""Tests for WordPiece encoding. The inline texts and the small vocabulary are synthetic."""

import pytest
from tokenizers import BertWordPieceTokenizer

from tallyforge.functions.subwords import build_model_inputs, piece_ids
from tallyforge.plans.tweets.encoding import tweet_subword_ids
from tallyforge.plans.tweets.inputs import load_tweets, load_vocabulary
from tallyforge.sources.scratch import create_small_dataframe
from tallyforge.sources.tables import SCHEMAS
from tallyforge.sources.vocabulary import Vocabulary
from tests.support import evaluate, collect_rows

TOKENS = "[PAD] [UNK] [CLS] [SEP] [MASK] fire forest ##s burn ##ing s".split() + [
    "s" * 900
]


@pytest.fixture(scope="module")
def vocabulary(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "tokens.txt"
    path.write_text("\n".join(TOKENS) + "\n")
    return Vocabulary.load(spark, str(path))


def test_words_are_tokenized_left_to_right(spark, vocabulary):
    cases = {
        "forest fires burning": [6, 5, 7, 8, 9],
        "Fire firex": [1, 1],
        "fire[SEP]forest": [5, 3, 6],
        "fi​re\x00 ​": [5],
        "fire,火fire": [5, 1, 1, 5],
        "s" * 100: [10] + [7] * 99,
        "s" * 101: [1],
        "": [],
        None: [],
    }
    assert evaluate(spark, "string", cases, lambda c: piece_ids(c, vocabulary)) == [
        *cases.values()
    ]


def test_fixed_length_inputs_are_padded_and_keep_sep_token(spark, vocabulary):
    def evaluate_field(name):
        token_ids = [[6, 5, 7], [6, 5, 7, 8, 9], []]
        return evaluate(
            spark,
            "array<long>",
            token_ids,
            lambda c: build_model_inputs(c, vocabulary, 6)[name],
        )

    assert evaluate_field("input_ids") == [
        [2, 6, 5, 7, 3, 0],
        [2, 6, 5, 7, 8, 3],
        [2, 3, 0, 0, 0, 0],
    ]
    assert evaluate_field("attention_mask") == [
        [1] * 5 + [0],
        [1] * 6,
        [1, 1, 0, 0, 0, 0],
    ]
    assert evaluate_field("token_type_ids") == [[0] * 6] * 3


def test_vocabulary_round_trip_preserves_ids(spark, vocabulary, tmp_path):
    vocabulary.save(str(tmp_path / "saved"))
    assert Vocabulary.load(spark, str(tmp_path / "saved")).ids == vocabulary.ids


def test_vocabulary_requires_special_tokens(spark):
    with pytest.raises(ValueError, match="UNK"):
        Vocabulary(
            create_small_dataframe(spark, [("[PAD]", 0)], SCHEMAS["subword_vocab"])
        )


def test_tweet_encoding_matches_reference_tokenizer(spark, data_dir):
    tokenizer = BertWordPieceTokenizer(
        load_vocabulary(spark, data_dir).ids, lowercase=False
    )
    texts = [
        row["text"] or ""
        for row in collect_rows(load_tweets(spark, data_dir), "tweet_id")
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = collect_rows(tweet_subword_ids(spark, data_dir), "tweet_id")
    assert [row["piece_ids"] for row in encoded] == expected
