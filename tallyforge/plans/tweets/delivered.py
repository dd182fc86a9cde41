"""Train and save a disaster classifier from incoming CSV files, and use it for batch scoring."""

import dataclasses
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyforge.functions.matrices import classify
from tallyforge.functions.scoring import null_prediction
from tallyforge.functions.subwords import MAX_LENGTH
from tallyforge.models.epochs import train
from tallyforge.models.networks import BagOfTokensClassifier
from tallyforge.operators.lemmas import TextCleaner
from tallyforge.operators.sampling import TRAIN
from tallyforge.plans.feeds.loading import parse_and_quarantine, record_key
from tallyforge.plans.tweets.encoding import EPOCHS, encode
from tallyforge.plans.tweets.inputs import (
    SEED,
    is_labelled,
    load_vocabulary,
    with_split,
)
from tallyforge.sources.feeds import TWEETS
from tallyforge.sources.scratch import (
    materialise,
    new_scratch_path,
    create_small_dataframe,
    write_table,
)
from tallyforge.sources.tables import SCHEMAS, load_table
from tallyforge.sources.tensors import Weights, load_tensors, store_tensors
from tallyforge.sources.vocabulary import Vocabulary

_OUTPUT_COLUMNS = ("file_id", "line_no", "tweet_id", "target")


@dataclasses.dataclass(frozen=True)
class TextModel:
    """A pipeline that cleans, encodes and scores raw text. Scores are null without ``weights``."""

    stop_words: DataFrame
    lexicon: DataFrame | None
    vocabulary: Vocabulary
    max_length: int = MAX_LENGTH
    weights: Weights = dataclasses.field(default_factory=dict)

    @property
    def network(self) -> BagOfTokensClassifier:
        """The network architecture for this model's weights."""
        return BagOfTokensClassifier.of(self.vocabulary, width=self.max_length)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written to ``model_dir`` by ``save``."""
        stop_words_df, lexicon_df, settings_df, tensors_df = (
            spark.read.parquet(f"{model_dir}/{name}")
            for name in ("stop_words", "lexicon", "settings", "weights")
        )
        vocabulary = Vocabulary.load(spark, f"{model_dir}/vocabulary")
        model = cls(
            stop_words_df, lexicon_df, vocabulary, settings_df.first().max_length
        )
        if tensors_df.isEmpty():
            return model
        shapes = {
            name: tensor.shape
            for name, tensor in model.network.initial_weights(0).items()
        }
        return dataclasses.replace(model, weights=load_tensors(tensors_df, shapes))

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        spark = self.stop_words.sparkSession
        empty_lexicon_df = create_small_dataframe(spark, [], SCHEMAS["verb_lexicon"])
        settings_df = create_small_dataframe(
            spark, [[self.max_length]], "max_length int"
        )
        write_table(self.stop_words, f"{model_dir}/stop_words")
        write_table(
            empty_lexicon_df if self.lexicon is None else self.lexicon,
            f"{model_dir}/lexicon",
        )
        write_table(settings_df, f"{model_dir}/settings")
        self.vocabulary.save(f"{model_dir}/vocabulary")
        store_tensors(spark, self.weights, f"{model_dir}/weights")

    def encode(self, records_df: DataFrame) -> DataFrame:
        """Add a unique ``record`` key to parsed tweets and replace the text with ``input_ids``."""
        keyed_df = records_df.withColumn("record", record_key())
        cleaned_df = TextCleaner(self.stop_words, self.lexicon).clean(
            keyed_df, "record"
        )
        encoded_df = encode(cleaned_df, "clean_text", self.vocabulary, self.max_length)
        return encoded_df.select(*_OUTPUT_COLUMNS, "record", "input_ids")

    def score(self, encoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols``, the per-class ``probability`` and the ``prediction``."""
        network, weights = self.network, self.weights

        def compute_scores(input_ids: np.ndarray) -> np.ndarray:
            return network.scores(weights, network.piece_rows(input_ids))

        prediction = (
            classify(col("input_ids"), self.max_length, compute_scores)
            if weights
            else null_prediction()
        )
        return encoded_df.select(*passthrough_cols, prediction.alias("answer")).select(
            *passthrough_cols, "answer.*"
        )


def train_and_predict(
    lines: DataFrame,
    model: TextModel,
    output_dir: str,
    seed: int = SEED,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train new weights on the labelled CSV records, save the model, and score all records.

    Exactly 20% of the labelled records, rounded up, are held out. Scores come from the reloaded
    model and are null if the training split is missing a class. They are partitioned by split, so
    predictions for new tweets are in ``scores/split=unlabelled``. Malformed lines are quarantined
    in ``rejected_lines``. A rerun resumes from the last completed epoch if nothing has changed, and
    otherwise retrains from scratch. In both cases it overwrites the model and the scores.
    """
    records_df = parse_and_quarantine(lines, TWEETS, f"{output_dir}/rejected_lines")
    encoded_df = with_split(
        materialise(model.encode(records_df), "encoded-tweets"), seed, "record"
    )
    examples_df = encoded_df.filter(is_labelled()).selectExpr(
        "xxhash64(record) AS key", "target AS label", "split", "input_ids AS inputs"
    )
    weights = {}
    if (
        examples_df.filter(col("split") == TRAIN).select("label").distinct().count()
        == 2
    ):
        weights, _ = train(
            examples_df, model.network, epochs, seed, output_dir, separate_runs=True
        )
    dataclasses.replace(model, weights=weights).save(output_dir)
    scores_df = TextModel.load(lines.sparkSession, output_dir).score(
        encoded_df, *_OUTPUT_COLUMNS, "split"
    )
    return write_table(scores_df, f"{output_dir}/scores", partition_by="split")


def score_lines(lines: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score CSV records using only a saved model, writing ``scores`` and ``rejected_lines``."""
    model = TextModel.load(lines.sparkSession, model_dir)
    encoded_df = model.encode(
        parse_and_quarantine(lines, TWEETS, f"{output_dir}/rejected_lines")
    )
    return write_table(
        model.score(encoded_df, *_OUTPUT_COLUMNS), f"{output_dir}/scores"
    )


def text_predictions_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for ten epochs on labelled CSV tweets, then score all tweets with the saved model."""
    lookup_dfs = (
        load_table(spark, data_dir, name) for name in ("stop_words", "verb_lexicon")
    )
    model = TextModel(*lookup_dfs, load_vocabulary(spark, data_dir))
    lines = load_table(spark, data_dir, "csv_lines")
    return train_and_predict(lines, model, new_scratch_path(spark, "tweet-predictions"))
