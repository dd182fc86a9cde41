"""Train, tune, evaluate and apply the stroke models."""

import json

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, get, isnull, lit, when

from tallyforge.functions.scoring import linear_score, sigmoid
from tallyforge.models.examples import cached_examples, score_table, fit_in_parallel
from tallyforge.models.forest import FOREST_GRID, Forest, fit_forest, tune_forest
from tallyforge.models.logistic import LOGISTIC_GRID, fit_logistic, tune_logistic
from tallyforge.models.tuning import (
    ParamGrid,
    ConfusionCounts,
    GridSearchResult,
    confusion_count_exprs,
)
from tallyforge.operators import metrics
from tallyforge.operators.columns import round_numeric
from tallyforge.operators.sampling import TEST, TRAIN, random_split
from tallyforge.plans.risk.features import (
    FEATURE_COLUMNS,
    SEED,
    TEST_FRACTION,
    encode_patients,
    load_encoder,
    load_patients,
    publish_features,
)
from tallyforge.sources.scratch import (
    new_scratch_path,
    create_small_dataframe,
    write_table,
)
from tallyforge.sources.tensors import Weights, load_tensors, store_tensors

RISK_TENSORS = {"risk/kernel": (len(FEATURE_COLUMNS),), "risk/bias": (1,)}
TUNED_MODELS = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": Forest,
}


def _is_labelled() -> Column:
    return col("stroke").isin(0, 1)


def prepare_examples(
    patients: DataFrame, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Return ``patient_id``, ``label``, ``features`` and ``split`` for complete, labelled patients.

    Patients with missing inputs or a label other than 0 or 1 are still written to ``output_dir``.
    """
    labelled = publish_features(patients, output_dir).filter(_is_labelled())
    examples = labelled.select("patient_id", col("stroke").alias("label"), "features")
    return random_split(examples, "patient_id", TEST_FRACTION, seed)


def _filter_training_set(examples: DataFrame) -> DataFrame:
    return examples.filter(col("split") == TRAIN)


def _score_test_set(examples: DataFrame, model: Model) -> DataFrame:
    return score_table(examples.filter(col("split") == TEST).drop("split"), model)


def build_model_report(
    patients: DataFrame,
    output_dir: str,
    seed: int = SEED,
    logistic_grid: ParamGrid = LOGISTIC_GRID,
    forest_grid: ParamGrid = FOREST_GRID,
) -> DataFrame:
    """Tune and refit both models on the training set, then evaluate them on the 20% test set.

    Writes the features, the excluded patients (``incomplete`` and ``unusable_labels``), each model
    with its grid search results, and the test set scores to ``output_dir``.
    """
    examples = prepare_examples(patients, output_dir, seed)
    write_table(
        patients.filter(~_is_labelled().eqNullSafe(True)),
        f"{output_dir}/unusable_labels",
    )
    logistic_scores, forest_scores = (
        _score_test_set(examples, model).withColumn("model", lit(name))
        for name, model in _tune_models(
            examples, output_dir, seed, logistic_grid, forest_grid
        )
    )
    scores = write_table(
        logistic_scores.union(forest_scores), f"{output_dir}/held_out_scores"
    )

    row_count, train_count = examples.agg(
        count("*"), count_if(col("split") == TRAIN)
    ).first()
    confusion_counts = scores.groupBy("model").agg(*confusion_count_exprs())
    weighted_metrics = metrics.weighted_metrics(
        metrics.count_outcomes(scores, ["model"]), ["model"]
    )
    roc_auc = metrics.roc_auc(metrics.build_score_label_pairs(scores), ["model"])
    return (
        confusion_counts.join(weighted_metrics, "model")
        .join(roc_auc, "model")
        .select(
            "model",
            lit(row_count).cast("bigint").alias("patients"),
            lit(train_count).cast("bigint").alias("train_rows"),
            *ConfusionCounts._fields,
            "accuracy",
            "weighted_precision",
            "roc_auc",
        )
        .transform(round_numeric, 4)
    )


def store_tuned_models(
    patients: DataFrame,
    model_dir: str,
    seed: int = SEED,
    logistic_grid: ParamGrid = LOGISTIC_GRID,
    forest_grid: ParamGrid = FOREST_GRID,
) -> None:
    """Tune and save both models with their category indexes, as ``build_model_report`` does.

    The ``winners`` table lists each model's best hyperparameters. If the training set is missing a
    class, tuning is skipped and the table is empty.
    """
    examples = prepare_examples(patients, model_dir, seed)
    if _filter_training_set(examples).select("label").distinct().count() == 2:
        _tune_models(examples, model_dir, seed, logistic_grid, forest_grid)
    else:
        _write_best_params(patients.sparkSession, {}, model_dir)


def _tune_models(
    examples: DataFrame,
    model_dir: str,
    seed: int,
    logistic_grid: ParamGrid,
    forest_grid: ParamGrid,
) -> list[tuple[str, Model]]:
    tuners = {
        "logistic_regression": (tune_logistic, logistic_grid),
        "random_forest": (tune_forest, forest_grid),
    }

    def tune_and_store(name: str) -> tuple[Model, str]:
        tuner, grid = tuners[name]
        search = tuner(_filter_training_set(examples), "patient_id", seed, grid)
        best_params = (
            _store_search_results(search, f"{model_dir}/{name}")
            .filter("chosen")
            .select(*grid)
            .first()
        )
        return search.model, json.dumps(best_params.asDict())

    models, params_json = zip(
        *fit_in_parallel(examples.sparkSession, tune_and_store, tuners)
    )
    _write_best_params(examples.sparkSession, dict(zip(tuners, params_json)), model_dir)
    return list(zip(tuners, models))


def _write_best_params(
    spark: SparkSession, params_by_model: dict[str, str], model_dir: str
) -> None:
    best_params = create_small_dataframe(
        spark, params_by_model.items(), "model string, settings string"
    )
    write_table(best_params, f"{model_dir}/winners")


def load_best_models(spark: SparkSession, model_dir: str) -> dict[str, Model]:
    """Load the best models from the latest tuning run in ``model_dir``, keyed by name."""
    names = (row.model for row in spark.read.parquet(f"{model_dir}/winners").collect())
    return {
        name: TUNED_MODELS[name].load(f"{model_dir}/{name}/model") for name in names
    }


def _store_search_results(search: GridSearchResult, output_dir: str) -> DataFrame:
    if isinstance(search.model, Forest):
        search.model.save(f"{output_dir}/model")
    else:
        search.model.write().overwrite().save(f"{output_dir}/model")
    return write_table(search.candidates, f"{output_dir}/candidates")


def _fit_all_labelled(
    examples: DataFrame,
) -> tuple[LogisticRegressionModel | None, int]:
    """Return the converged logistic model (``None`` if a class is missing) and the row count."""
    row_count, positive_count = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if not 0 < positive_count < row_count:
        return None, row_count
    with cached_examples(examples, "patient_id") as cached:
        return fit_logistic(cached), row_count


def store_stroke_model(patients: DataFrame, model_dir: str) -> None:
    """Fit the logistic model on all labelled patients and save it with its category indexes.

    The ``weights`` table is empty if either class is missing from the labels.
    """
    model, _ = _fit_all_labelled(prepare_examples(patients, model_dir))
    tensors = (
        [model.coefficients.toArray(), model.interceptVector.toArray()] if model else []
    )
    store_tensors(
        patients.sparkSession, dict(zip(RISK_TENSORS, tensors)), f"{model_dir}/weights"
    )


def with_stroke_scores(encoded: DataFrame, weights: Weights | None) -> DataFrame:
    """Add the linear ``score`` and its ``probability``; null if features or weights are missing."""
    score = lit(None).cast("double")
    if weights:
        score = linear_score(
            col("features"), weights["risk/kernel"], weights["risk/bias"][0]
        )
    return encoded.withColumn("score", score).withColumn(
        "probability", sigmoid(col("score"))
    )


def score_patients(patients: DataFrame, model_dir: str) -> DataFrame:
    """Score patients with the model and category indexes saved by ``store_stroke_model``."""
    spark = patients.sparkSession
    weights_df = spark.read.parquet(f"{model_dir}/weights")
    weights = None if weights_df.isEmpty() else load_tensors(weights_df, RISK_TENSORS)
    encoded = encode_patients(patients, load_encoder(spark, model_dir))
    return with_stroke_scores(encoded, weights).select(
        "patient_id",
        (col("status") != "incomplete").alias("complete"),
        "probability",
        (col("probability") > 0.5).cast("int").alias("prediction"),
    )


def score_with_tuned(
    patients: DataFrame, report_dir: str, model_name: str
) -> DataFrame:
    """Score patients like ``score_patients``, using a model saved by ``build_model_report``."""
    model = TUNED_MODELS[model_name].load(f"{report_dir}/{model_name}/model")
    encoded = encode_patients(patients, load_encoder(patients.sparkSession, report_dir))
    is_complete = (col("status") != "incomplete").alias("complete")
    scores = with_model_scores(
        encoded.select("patient_id", "status", "features"), model
    )
    return scores.select("patient_id", is_complete, "probability", "prediction")


def with_model_scores(encoded: DataFrame, model: Model | None) -> DataFrame:
    """Replace ``features`` with ``probability`` and ``prediction``.

    Both are null if the features or the model are missing.
    """
    if model is None:
        scored = encoded.drop("features").withColumn(
            "probability", lit(None).cast("double")
        )
    else:
        # MLlib rejects null vectors, so fill missing features with zeros and null out their scores.
        features = coalesce("features", lit([0.0] * len(FEATURE_COLUMNS)))
        stroke_probability = when(col("status") == "ok", get("probability", 1))
        scored = score_table(encoded.withColumn("features", features), model)
        scored = scored.drop("raw_prediction").withColumn(
            "probability", stroke_probability
        )
    return scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_examples(
        load_patients(spark, data_dir), new_scratch_path(spark, "risk-features")
    )


def _build_tuning_table(
    spark: SparkSession, data_dir: str, tuner, grid: ParamGrid
) -> DataFrame:
    examples = _load_examples(spark, data_dir)
    search = tuner(_filter_training_set(examples), "patient_id", SEED, grid)
    param_columns = [
        col(name).cast("int") if isinstance(grid[name][0], int) else name
        for name in grid
    ]
    return _store_search_results(search, new_scratch_path(spark, "risk-search")).select(
        *param_columns,
        lit(examples.count()).cast("bigint").alias("patients"),
        *ConfusionCounts._fields,
        "weighted_f1",
        "chosen",
    )


def risk_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set accuracy, precision and ROC AUC for both models, tuned on the full grids."""
    return build_model_report(
        load_patients(spark, data_dir), new_scratch_path(spark, "risk-report")
    )


def risk_logistic_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for the 16 logistic regression candidates, flagging the best."""
    return _build_tuning_table(spark, data_dir, tune_logistic, LOGISTIC_GRID)


def risk_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for the 162 random forest candidates, flagging the best."""
    return _build_tuning_table(spark, data_dir, tune_forest, FOREST_GRID)


def risk_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the converged elastic-net model; empty if a class is missing."""
    model, patient_count = _fit_all_labelled(_load_examples(spark, data_dir))
    rows = []
    if model:
        terms = zip(
            ["intercept", *FEATURE_COLUMNS],
            [model.intercept, *model.coefficients.toArray()],
        )
        objective = model.summary.objectiveHistory[-1]
        rows = [
            (term, float(coefficient), objective, patient_count)
            for term, coefficient in terms
        ]
    schema = "term string, coefficient double, objective double, patients bigint"
    return create_small_dataframe(spark, rows, schema)


def risk_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest with default parameters on the training set and score both splits."""
    examples = _load_examples(spark, data_dir)
    with cached_examples(_filter_training_set(examples), "patient_id") as training_set:
        forest = fit_forest(training_set, SEED)
    return score_table(examples, forest).withColumnRenamed("label", "stroke")


def risk_held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model on the training set and score the test set."""
    examples = _load_examples(spark, data_dir)
    with cached_examples(_filter_training_set(examples), "patient_id") as training_set:
        model = fit_logistic(training_set)
    return _score_test_set(examples, model).withColumnRenamed("label", "stroke")


def risk_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then predict the stroke probability of each unlabelled patient."""
    patients = load_patients(spark, data_dir)
    model_dir = new_scratch_path(spark, "stroke-model")
    store_stroke_model(patients, model_dir)
    scores = score_patients(patients.filter(isnull("stroke")), model_dir)
    return write_table(scores, f"{model_dir}/scores")
