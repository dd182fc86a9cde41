"""Binary logistic regression with elastic-net regularization, using MLlib."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from tallyforge.models.tuning import (
    ParamGrid,
    ConfusionCounts,
    GridSearchResult,
    FitReuseStrategy,
    evaluate_model,
    tune,
)

# Default search grid (16 parameter combinations).
LOGISTIC_GRID = {
    "reg_param": (0.01, 0.1),
    "max_iter": (5, 10),
    "tol": (1e-4, 1e-5),
    "elastic_net": (0.25, 0.75),
}


def fit_logistic(
    rows: DataFrame,
    reg_param: float = 0.01,
    elastic_net: float = 0.25,
    max_iter: int = 500,
    tol: float = 1e-9,
) -> LogisticRegressionModel:
    """Fit a logistic regression on the output of ``cached_examples``, by default to convergence.

    Regularization applies to the standardized coefficients, and ``elastic_net`` is the L1 ratio.
    """
    return LogisticRegression(
        family="binomial",
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
    ).fit(rows)


def _evaluate_tolerances(
    fit: Callable[..., LogisticRegressionModel],
    validation: DataFrame,
    settings: list[dict],
) -> list[ConfusionCounts]:
    """Evaluate parameter combinations that differ only in ``tol``.

    If the fit with the loosest tolerance reaches ``max_iter``, tighter tolerances would produce the
    same model, so its result is reused.
    """
    max_tol_params = max(settings, key=lambda params: params.get("tol", 0))
    model = fit(**max_tol_params)
    result = evaluate_model(model, validation)
    reached_max_iter = model.summary.totalIterations >= model.getMaxIter()
    return [
        (
            result
            if reached_max_iter or params is max_tol_params
            else evaluate_model(fit(**params), validation)
        )
        for params in settings
    ]


def tune_logistic(
    examples: DataFrame, key: str, seed: int, grid: ParamGrid = LOGISTIC_GRID
) -> GridSearchResult:
    """Grid search ``fit_logistic`` hyperparameters."""
    return tune(
        examples,
        key,
        fit_logistic,
        grid,
        seed,
        FitReuseStrategy(["tol"], _evaluate_tolerances),
    )
