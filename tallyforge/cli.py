"""Command-line interface: one subcommand per job, each with an input path and output directory."""

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.images import is_valid_image, make_augmentation_range
from tallyforge.models.networks import Perceptron
from tallyforge.operators.csv_lines import audit_files, infer_types
from tallyforge.operators.history import build_training_report
from tallyforge.operators.lemmas import TextCleaner
from tallyforge.plans.digits import classifiers as digit_models
from tallyforge.plans.digits import delivered as digit_files
from tallyforge.plans.digits import tables as digit_tables
from tallyforge.plans.evaluation.predictions import publish_evaluation
from tallyforge.plans.evaluation.runs import merge_epochs
from tallyforge.plans.feeds.loading import FeedTable
from tallyforge.plans.feeds.records import split_csv_records
from tallyforge.plans.risk import classifiers as risk_models
from tallyforge.plans.risk import delivered as risk_files
from tallyforge.plans.risk import features as risk_features
from tallyforge.plans.sales import audits, corrections, report, upkeep
from tallyforge.plans.tweets import classifiers as tweet_models
from tallyforge.plans.tweets import delivered as tweet_files
from tallyforge.plans.tweets import encoding
from tallyforge.plans.tweets import features as tweet_features
from tallyforge.session import build_session
from tallyforge.sources.csv_files import read_csv, read_feed, read_records
from tallyforge.sources.deliveries import read_delivery
from tallyforge.sources.feeds import DIGITS, FEEDS, PATIENTS, RECEIPTS, TWEETS, Feed
from tallyforge.sources.scratch import create_small_dataframe, write_table
from tallyforge.sources.tables import SCHEMAS
from tallyforge.sources.vocabulary import Vocabulary
from tallyforge.streaming import sales as sales_streams
from tallyforge.streaming import scoring as scoring_streams
from tallyforge.streaming.sinks import catch_up, read_inbox

Arguments = argparse.Namespace


def _parse_number(text: str) -> int | float:
    return int(text) if text.isdigit() else float(text)


_MERGE_JOBS = {
    "invoices": upkeep.merge_invoices,
    "running-totals": upkeep.refresh_totals,
    "epochs": merge_epochs,
}
# Streaming jobs that need no extra arguments, each paired with its source table.
_STREAMING_JOBS = {
    "sales-measures": (sales_streams.append_measures, "till_receipts"),
    "daily-totals": (sales_streams.keep_daily_totals, "till_receipts"),
    "city-totals": (sales_streams.keep_city_totals, "csv_lines"),
    "model-metrics": (scoring_streams.keep_model_metrics, "prediction_log"),
}
_OPTIONS = {
    "--run-date": {
        "type": datetime.date.fromisoformat,
        "help": "YYYY-MM-DD; default today",
    },
    "--periods": {
        "nargs": "+",
        "help": "months to replace, YYYY-MM or undated; default all",
    },
    "--feed": {"choices": list(FEEDS), "required": True},
    "--table": {"choices": list(_MERGE_JOBS), "required": True},
    "--job": {"choices": list(_STREAMING_JOBS), "required": True},
    "--seed": {"type": int},
    "--epochs": {"type": int},
    "--target-accuracy": {
        "type": float,
        "help": "stop once training accuracy reaches this",
    },
    "--logistic-grid": {
        "type": json.loads,
        "help": 'JSON, such as {"reg_param": [0.01, 0.1]}',
    },
    "--forest-grid": {
        "type": json.loads,
        "help": 'JSON, such as {"max_depth": [5, 10]}',
    },
    "--model": {"required": True, "help": "output folder of the job that trained it"},
    "--tuned": {
        "choices": list(risk_models.TUNED_MODELS),
        "help": "a model of risk-report",
    },
    "--unlabelled": {"help": "more input without labels, in the same format"},
    "--tax-pct": {"type": _parse_number, "help": "tax rate in percent; default 5"},
    "--max-length": {"type": int, "help": "tokens in an encoded text; default 25"},
    "--rotation": {
        "type": float,
        "help": "greatest turn of a variant in degrees; default 10",
    },
    "--zoom": {"type": float, "help": "greatest change of scale; default 0.1"},
    "--shift": {
        "type": float,
        "help": "greatest shift as a share of the side; default 0.1",
    },
    "--width-shift": {"type": float, "help": "the same across only; default --shift"},
    "--height-shift": {
        "type": float,
        "help": "the same up and down only; default --shift",
    },
    "--learning-rate": {"type": float},
    "--shards": {
        "type": int,
        "help": "copies of the network that train at once; default 8",
    },
    "--stop-words": {"help": "table of word; default Spark's English list"},
    "--lexicon": {"help": "table of word and base; by default verbs stay as they are"},
    "--vocabulary": {
        "required": True,
        "help": "table of token and token_id, or a .txt list",
    },
}
_WORD_LIST_OPTIONS = ("--stop-words", "--lexicon")
_TEXT_INPUT_OPTIONS = (*_WORD_LIST_OPTIONS, "--vocabulary")
_IMAGE_TRAINING_OPTIONS = (
    *("--seed", "--epochs", "--target-accuracy", "--learning-rate", "--shards"),
    *("--rotation", "--zoom", "--shift", "--width-shift", "--height-shift"),
)
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith((".csv", ".csv.gz"))


def _get_input_paths(args: Arguments) -> list[str]:
    """Return the input path, plus the ``--unlabelled`` path if provided."""
    return [args.input, *filter(None, [getattr(args, "unlabelled", None)])]


def _read_input(spark: SparkSession, args: Arguments, feed: Feed) -> DataFrame:
    paths = _get_input_paths(args)
    if all(map(_is_csv, paths)):
        return read_feed(spark, paths, feed)
    return spark.read.parquet(*paths, mergeSchema=len(paths) > 1)


def _read_csv_records(spark: SparkSession, args: Arguments, feed: Feed) -> DataFrame:
    paths = _get_input_paths(args)
    if all(map(_is_csv, paths)):
        return read_records(spark, paths, feed)
    records = spark.read.parquet(*paths)
    return records.filter(records["feed"] == feed.name)


def _get_provided_options(args: Arguments, *names: str) -> dict:
    """Return the named options that were set, so the rest fall back to the job's defaults."""
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _load_word_lists(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame | None]:
    def read_table(path: str, table: str) -> DataFrame:
        return (
            read_csv(spark, path, SCHEMAS[table])
            if _is_csv(path)
            else spark.read.parquet(path)
        )

    lexicon = read_table(args.lexicon, "verb_lexicon") if args.lexicon else None
    if args.stop_words:
        return read_table(args.stop_words, "stop_words"), lexicon
    default_stop_words = [
        [word] for word in StopWordsRemover.loadDefaultStopWords("english")
    ]
    return (
        create_small_dataframe(spark, default_stop_words, SCHEMAS["stop_words"]),
        lexicon,
    )


def _load_text_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, TextCleaner, Vocabulary]:
    cleaner = TextCleaner(*_load_word_lists(spark, args))
    return (
        _read_input(spark, args, TWEETS),
        cleaner,
        Vocabulary.load(spark, args.vocabulary),
    )


@_register_command("sales-report", "--run-date", "--tax-pct")
def _run_sales_report(spark: SparkSession, args: Arguments) -> None:
    """Write the 25-column sales report from till receipts and print its name."""
    options = _get_provided_options(args, "run_date", "tax_pct")
    print(
        report.publish_report(
            _read_input(spark, args, RECEIPTS), args.output, **options
        ).name
    )


@_register_command("sales-report-from-records", "--run-date", "--tax-pct")
def _run_sales_report_from_records(spark: SparkSession, args: Arguments) -> None:
    """Write the sales report from raw CSV records and quarantine those that fail to parse."""
    records = _read_csv_records(spark, args, RECEIPTS)
    options = _get_provided_options(args, "run_date", "tax_pct")
    print(report.publish_report_from_lines(records, args.output, **options).name)


@_register_command("sales-months", "--periods", "--tax-pct")
def _export_monthly_sales(spark: SparkSession, args: Arguments) -> None:
    """Write the sales report as CSV, partitioned by sale month."""
    report_df = report.build_report(
        _read_input(spark, args, RECEIPTS), **_get_provided_options(args, "tax_pct")
    )
    report.publish_months(report_df, args.output, args.periods)


@_register_command("sales-republish", "--tax-pct")
def _republish_sales_report(spark: SparkSession, args: Arguments) -> None:
    """Upsert one Parquet batch of new and corrected invoices into the published monthly report."""
    deliveries = [read_delivery(spark, args.input)]
    corrections.republish(
        spark, deliveries, args.output, **_get_provided_options(args, "tax_pct")
    )


@_register_command("sales-check")
def _validate_sales(spark: SparkSession, args: Arguments) -> None:
    """Quarantine receipts that would produce incorrect report rows and show counts by reason."""
    problems = audits.quarantine_problems(
        _read_input(spark, args, RECEIPTS), f"{args.output}/quarantine"
    )
    problems.groupBy("problem").count().orderBy("problem").show()


@_register_command("cut-records")
def _split_csv_files(spark: SparkSession, args: Arguments) -> None:
    """Split raw CSV files of any schema into numbered records and quarantine malformed ones."""
    split_csv_records(spark, [args.input], args.output)


def _read_records_and_write_paths(
    spark: SparkSession, args: Arguments, feed: Feed
) -> DataFrame:
    """Read the input records and, if they have file paths, write an id-to-path ``paths`` table."""
    records = _read_csv_records(spark, args, feed)
    if "file_path" in records.columns:
        write_table(
            records.select("file_id", "file_path").distinct(), f"{args.output}/paths"
        )
    return records


@_register_command("audit-records", "--feed")
def _audit_records(spark: SparkSession, args: Arguments) -> None:
    """Audit raw CSV records per file and infer each file's column types."""
    records = _read_records_and_write_paths(spark, args, FEEDS[args.feed])
    write_table(audit_files(records), f"{args.output}/files")
    write_table(infer_types(records), f"{args.output}/columns")


@_register_command("load-records", "--feed")
def _load_records(spark: SparkSession, args: Arguments) -> None:
    """Load a feed's raw CSV records into its typed table, ingesting each file only once."""
    feed = FEEDS[args.feed]
    FeedTable(spark, feed, args.output).load(_read_csv_records(spark, args, feed))


@_register_command("merge", "--table")
def _merge_delivery(spark: SparkSession, args: Arguments) -> None:
    """Idempotently merge a Parquet delivery into a table. Fail if it changed after being merged."""
    _MERGE_JOBS[args.table](spark, [read_delivery(spark, args.input)], args.output)


@_register_command("catch-up", "--job")
def _run_streaming_job(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the input that has arrived since its last run."""
    job, table = _STREAMING_JOBS[args.job]
    catch_up(spark, job(read_inbox(spark, args.input, table), args.output))


@_register_command("risk-features")
def _build_risk_features(spark: SparkSession, args: Arguments) -> None:
    """Write the patient feature table and category indexes."""
    risk_features.publish_features(_read_input(spark, args, PATIENTS), args.output)


@_register_command("risk-report", "--seed", "--logistic-grid", "--forest-grid")
def _run_risk_report(spark: SparkSession, args: Arguments) -> None:
    """Tune both stroke models and show their held-out results."""
    options = _get_provided_options(args, "seed", "logistic_grid", "forest_grid")
    results = risk_models.build_model_report(
        _read_input(spark, args, PATIENTS), args.output, **options
    )
    write_table(results, f"{args.output}/report").show()


@_register_command("risk-train")
def _train_risk_model(spark: SparkSession, args: Arguments) -> None:
    """Fit the logistic regression stroke model and save it with its category indexes."""
    risk_models.store_stroke_model(_read_input(spark, args, PATIENTS), args.output)


@_register_command("risk-score", "--model", "--tuned")
def _score_patients(spark: SparkSession, args: Arguments) -> None:
    """Score patients with the model from risk-train or a tuned model from risk-report."""
    patients = _read_input(spark, args, PATIENTS)
    if args.tuned:
        scores = risk_models.score_with_tuned(patients, args.model, args.tuned)
    else:
        scores = risk_models.score_patients(patients, args.model)
    write_table(scores, f"{args.output}/scores")


@_register_command("risk-tune", "--seed", "--logistic-grid", "--forest-grid")
def _tune_risk_models(spark: SparkSession, args: Arguments) -> None:
    """Tune both stroke models; save the best of each with hyperparameters and category indexes."""
    options = _get_provided_options(args, "seed", "logistic_grid", "forest_grid")
    risk_models.store_tuned_models(
        _read_input(spark, args, PATIENTS), args.output, **options
    )


@_register_command("risk-score-records", "--model")
def _score_patient_records(spark: SparkSession, args: Arguments) -> None:
    """Score raw CSV records with both models from risk-tune or risk-report."""
    risk_files.score_lines(
        _read_records_and_write_paths(spark, args, PATIENTS), args.model, args.output
    )


@_register_command("text-features", *_WORD_LIST_OPTIONS)
def _build_text_features(spark: SparkSession, args: Arguments) -> None:
    """Write the cleaned text and eight text statistics for each tweet."""
    tweets = _read_input(spark, args, TWEETS)
    tweet_features.write_features(tweets, *_load_word_lists(spark, args), args.output)


@_register_command("text-table", *_TEXT_INPUT_OPTIONS, "--seed", "--max-length")
def _build_text_table(spark: SparkSession, args: Arguments) -> None:
    """Write the labelled tweets as fixed-length token arrays, with the vocabulary."""
    options = _get_provided_options(args, "seed", "max_length")
    encoding.write_training_table(
        *_load_text_inputs(spark, args), args.output, **options
    )


@_register_command(
    "text-report", *_TEXT_INPUT_OPTIONS, "--seed", "--epochs", "--max-length"
)
def _run_text_report(spark: SparkSession, args: Arguments) -> None:
    """Start or resume training the tweet classifier and show its best accuracy and loss."""
    options = _get_provided_options(args, "seed", "epochs", "max_length")
    result = tweet_models.train_text_model(
        *_load_text_inputs(spark, args), args.output, **options
    )
    build_training_report(result.history).show()


@_register_command("text-classify", *_TEXT_INPUT_OPTIONS, "--unlabelled", "--seed")
def _train_and_score_tweets(spark: SparkSession, args: Arguments) -> None:
    """Train on the labelled tweets, save the model and write scores for all tweets."""
    tweet_models.classify_tweets(
        *_load_text_inputs(spark, args),
        args.output,
        **_get_provided_options(args, "seed"),
    )


@_register_command("text-score", *_WORD_LIST_OPTIONS, "--model")
def _score_tweets(spark: SparkSession, args: Arguments) -> None:
    """Score tweets with the model of text-classify, given the same word lists."""
    cleaner = TextCleaner(*_load_word_lists(spark, args))
    scores = tweet_models.score_tweets(
        _read_input(spark, args, TWEETS), cleaner, args.model
    )
    write_table(scores, f"{args.output}/scores")


@_register_command(
    "text-train-records",
    *_TEXT_INPUT_OPTIONS,
    "--unlabelled",
    "--seed",
    "--epochs",
    "--max-length",
)
def _train_and_score_tweet_records(spark: SparkSession, args: Arguments) -> None:
    """Train on raw CSV records, save the model with its word lists and score all records."""
    vocabulary = Vocabulary.load(spark, args.vocabulary)
    options = _get_provided_options(args, "max_length")
    model = tweet_files.TextModel(*_load_word_lists(spark, args), vocabulary, **options)
    records = _read_records_and_write_paths(spark, args, TWEETS)
    tweet_files.train_and_predict(
        records, model, args.output, **_get_provided_options(args, "seed", "epochs")
    )


@_register_command("text-score-records", "--model")
def _score_tweet_records(spark: SparkSession, args: Arguments) -> None:
    """Score delivered CSV records with the model of text-train-records."""
    tweet_files.score_lines(
        _read_records_and_write_paths(spark, args, TWEETS), args.model, args.output
    )


@_register_command("image-table", "--unlabelled", "--seed")
def _build_image_table(spark: SparkSession, args: Arguments) -> None:
    """Write scaled images with one-hot labels, by split, and quarantine invalid images."""
    images = _read_input(spark, args, DIGITS)
    digit_tables.publish_training_table(
        images, args.output, **_get_provided_options(args, "seed")
    )


def _get_image_training_config(args: Arguments) -> dict:
    augmentation_range = make_augmentation_range(
        **_get_provided_options(
            args, "rotation", "zoom", "shift", "width_shift", "height_shift"
        )
    )
    network = Perceptron(
        spread=augmentation_range,
        **_get_provided_options(args, "learning_rate", "shards"),
    )
    return {
        "network": network,
        **_get_provided_options(args, "seed", "epochs", "target_accuracy"),
    }


@_register_command("image-report", *_IMAGE_TRAINING_OPTIONS)
def _run_image_report(spark: SparkSession, args: Arguments) -> None:
    """Start or resume training a digit network on augmented images and show its best metrics."""
    images = _read_input(spark, args, DIGITS)
    result = digit_models.train_image_model(
        images, args.output, **_get_image_training_config(args)
    )
    build_training_report(result.history).show()


@_register_command("image-classify", "--unlabelled", *_IMAGE_TRAINING_OPTIONS)
def _train_and_score_images(spark: SparkSession, args: Arguments) -> None:
    """Train on the labelled images, save the network and write scores for all valid images."""
    digit_models.classify_digits(
        _read_input(spark, args, DIGITS),
        args.output,
        **_get_image_training_config(args),
    )


@_register_command("image-score", "--model")
def _score_images(spark: SparkSession, args: Arguments) -> None:
    """Score valid images with a saved digit network."""
    network, weights = digit_models.load_network(
        spark.read.parquet(f"{args.model}/weights")
    )
    images = _read_input(spark, args, DIGITS)
    prediction = digit_models.predict_with_network(images["pixels"], network, weights)
    scores = digit_models.score_images(
        images.filter(is_valid_image(images["pixels"])), prediction, "image_id"
    )
    write_table(scores, f"{args.output}/scores")


@_register_command("image-train-records", "--unlabelled", *_IMAGE_TRAINING_OPTIONS)
def _train_and_score_image_records(spark: SparkSession, args: Arguments) -> None:
    """Train on raw CSV records, save the network and score all valid images."""
    records = _read_records_and_write_paths(spark, args, DIGITS)
    digit_files.train_and_predict(
        records, args.output, **_get_image_training_config(args)
    )


@_register_command("image-score-records", "--model")
def _score_image_records(spark: SparkSession, args: Arguments) -> None:
    """Score raw CSV records with a saved digit network and quarantine invalid records."""
    digit_files.score_lines(
        _read_records_and_write_paths(spark, args, DIGITS), args.model, args.output
    )


@_register_command("evaluate")
def _evaluate_models(spark: SparkSession, args: Arguments) -> None:
    """Write each model's confusion matrix, metrics and ROC from a prediction log."""
    publish_evaluation(spark.read.parquet(args.input), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyforge", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "input", help="Parquet, or CSV if the path ends in .csv or .csv.gz"
        )
        subparser.add_argument("output", help="folder for the results")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
