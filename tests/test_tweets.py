"""Tests that compare tweet preprocessing with reference SQL queries."""

import pytest

from tallyforge.plans.tweets import encoding, features, heads, inputs, steps
from tallyforge.plans.tweets import sql as expected
from tests.support import assert_matches_sql, parametrize_sql_cases, create_input_df


@parametrize_sql_cases(
    {
        features.text_feature_table: expected.FEATURE_TABLE,
        features.tweet_clean_text: expected.CLEAN_TEXT,
        features.tweet_verb_lemmas: expected.VERB_LEMMAS,
        features.tweet_entity_counts: expected.ENTITY_COUNTS,
        features.tweet_keyword_profile: expected.KEYWORD_PROFILE,
        features.tweet_drop_unlocated: expected.TWEETS_WITH_LOCATION,
        features.tweet_apply_function: expected.APPLIED_RULES,
        features.tweet_csv_export: expected.EXPORTED,
        encoding.tweet_subword_ids: expected.SUBWORD_IDS,
        encoding.keyword_and_text: expected.KEYWORD_AND_TEXT,
        encoding.tweet_keyword_inputs: expected.KEYWORD_INPUTS,
        encoding.tweet_truncation_report: expected.TRUNCATION_REPORT,
        encoding.tweet_ordered_batches: expected.ORDERED_BATCHES,
        encoding.saved_vocabulary: expected.VOCABULARY_USE,
        heads.tweet_head_scores: expected.HEAD_SCORES,
        steps.filled_tweets: expected.FILLED_TWEETS,
        steps.tweets_as_text: expected.AS_TEXT,
        steps.decoded_keywords: expected.DECODED_KEYWORDS,
        steps.texts_without_punctuation: expected.WITHOUT_PUNCTUATION,
        steps.lowercase_texts: expected.LOWERCASE,
        steps.raw_words: expected.RAW_WORDS,
        steps.words_without_stop_words: expected.WITHOUT_STOP_WORDS,
        steps.words_as_lemmas: expected.AS_LEMMAS,
        steps.char_counts: expected.CHAR_COUNTS,
        steps.word_counts: expected.WORD_COUNTS,
        steps.unique_word_counts: expected.UNIQUE_WORD_COUNTS,
        steps.word_lengths: expected.WORD_LENGTHS,
        steps.hashtag_counts: expected.HASHTAG_COUNTS,
        steps.mention_counts: expected.MENTION_COUNTS,
        steps.question_mark_counts: expected.QUESTION_MARK_COUNTS,
        steps.url_counts: expected.URL_COUNTS,
        steps.cleaned_piece_ids: expected.CLEANED_PIECE_IDS,
        steps.fixed_length_inputs: expected.FIXED_LENGTH_INPUTS,
    }
)
def test_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(
    ("count_on", "signs"), [("raw", (1, 1, 2)), ("clean", (0, 0, 0))]
)
def test_symbols_are_counted_on_raw_or_cleaned_text(spark, sample_dir, count_on, signs):
    # Synthetic tweet.
    tweet_df = create_input_df(
        spark, "tweets", [{"tweet_id": 1, "text": "#qqq @zzz xx?? http://x.example"}]
    )
    features_df = features.with_features(
        tweet_df, inputs.load_cleaner(spark, sample_dir), count_on
    )
    assert features_df.select(features.STATISTICS).first() == (
        23,
        4,
        4,
        5.75,
        *signs,
        1,
    )
