"""Grid search for binary classifiers, scored by weighted F1 on one train/validation split."""

import functools
import itertools
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from tallyforge.models.examples import CONCURRENT_FITS, cached_examples, fit_in_parallel
from tallyforge.operators.sampling import is_sampled

ParamGrid = Mapping[str, Sequence]
VALIDATION_FRACTION = 0.2
_INNER_SPLIT = 1


class ConfusionCounts(NamedTuple):
    """Binary confusion matrix counts, with class 1 as the positive class."""

    tp: int
    fp: int
    tn: int
    fn: int

    @property
    def weighted_f1(self) -> Fraction:
        """Support-weighted F1, as an exact fraction so that rounding cannot break ties."""
        errors = self.fp + self.fn
        classes = ((self.tp, self.tp + self.fn), (self.tn, self.tn + self.fp))
        terms = (
            Fraction(2 * correct * support, 2 * correct + errors)
            for correct, support in classes
            if correct
        )
        return sum(terms, Fraction()) / max(sum(self), 1)


def confusion_count_exprs() -> list[Column]:
    """Build the four ``ConfusionCounts`` aggregates over ``label`` and ``prediction``."""
    cases = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    return [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            name
        )
        for name, (label, prediction) in cases.items()
    ]


def evaluate_model(model: Model, validation: DataFrame) -> ConfusionCounts:
    """Compute a model's confusion counts on the validation set."""
    return ConfusionCounts(
        *model.transform(validation).agg(*confusion_count_exprs()).first()
    )


def judge_each(
    fit: Callable[..., Model], validation: DataFrame, settings: list[dict]
) -> list[ConfusionCounts]:
    """Fit and evaluate one model per parameter combination."""
    return [evaluate_model(fit(**params), validation) for params in settings]


class FitReuseStrategy(NamedTuple):
    """Strategy for reusing fits within a family: candidates that differ only in ``varying``.

    ``judge_family`` is equivalent to ``judge_each`` for one family, but needs fewer fits. Families
    are scheduled in descending order of ``effort`` to avoid stragglers, with at most ``at_once``
    running concurrently. If set, ``fit_family`` is passed to ``judge_family`` instead of the
    single-model fit function. ``spread`` uses as many partitions as a standalone fit; it suits
    families whose passes merge little data per partition and whose results ignore partitioning.
    """

    varying: Collection[str] = ()
    judge_family: Callable[..., list[ConfusionCounts]] = judge_each
    effort: Callable[[dict], float] = lambda params: 0
    at_once: int = CONCURRENT_FITS
    fit_family: Callable | None = None
    spread: bool = False


class GridSearchResult(NamedTuple):
    """One row of metrics per candidate, and the best model refitted on the full dataset."""

    candidates: DataFrame
    model: Model


def _evaluate_candidates(
    fit: Callable[..., Model],
    validation: DataFrame,
    settings: list[dict],
    strategy: FitReuseStrategy,
) -> list[ConfusionCounts]:
    families = defaultdict(list)
    for index in sorted(
        range(len(settings)), key=lambda i: -strategy.effort(settings[i])
    ):
        fixed_values = (
            value
            for name, value in settings[index].items()
            if name not in strategy.varying
        )
        families[tuple(fixed_values)].append(index)

    def evaluate_family(indices: list[int]) -> list[ConfusionCounts]:
        return strategy.judge_family(
            fit, validation, [settings[index] for index in indices]
        )

    results = fit_in_parallel(
        validation.sparkSession, evaluate_family, families.values(), strategy.at_once
    )
    results_by_index = dict(
        zip(itertools.chain(*families.values()), itertools.chain(*results))
    )
    return [results_by_index[index] for index in range(len(settings))]


def tune(
    examples: DataFrame,
    key: str,
    fit: Callable[..., Model],
    grid: ParamGrid,
    seed: int,
    strategy: FitReuseStrategy = FitReuseStrategy(),
) -> GridSearchResult:
    """Run a grid search, passing each combination in ``grid`` to ``fit`` as keyword arguments.

    All candidates use the same 80/20 train/validation split. Ties go to the values listed earlier,
    parameter by parameter.
    """
    settings = [dict(zip(grid, values)) for values in itertools.product(*grid.values())]
    is_validation = is_sampled(key, VALIDATION_FRACTION, seed, _INNER_SPLIT)
    concurrent_fits = 1 if strategy.spread else min(len(settings), strategy.at_once)
    with cached_examples(examples, key, concurrent_fits) as cached_df:
        fit_candidate = functools.partial(
            strategy.fit_family or fit, cached_df.filter(~is_validation)
        )
        results = _evaluate_candidates(
            fit_candidate, cached_df.filter(is_validation), settings, strategy
        )
    best_index = max(range(len(settings)), key=lambda i: results[i].weighted_f1)
    with cached_examples(examples, key) as cached_df:
        model = fit(cached_df, **settings[best_index])
    candidates = [
        {
            **params,
            **result._asdict(),
            "weighted_f1": float(result.weighted_f1),
            "chosen": i == best_index,
        }
        for i, (params, result) in enumerate(zip(settings, results))
    ]
    return GridSearchResult(
        examples.sparkSession.createDataFrame(pa.Table.from_pylist(candidates)), model
    )
