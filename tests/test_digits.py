"""Test image validation and affine transforms against reference SQL and worked examples."""

import numpy as np
import pytest

from tallyforge.functions.images import (
    DEFAULT_AUGMENTATION_RANGE,
    AffineTransform,
    sample_transforms,
    resample,
)
from tallyforge.plans.digits import classifiers, tables, warps
from tallyforge.plans.digits import sql as expected
from tests.support import (
    assert_matches_sql,
    collect_rows,
    parametrize_sql_cases,
    create_input_df,
)


@parametrize_sql_cases(
    {
        tables.digit_validation: expected.VALIDATION,
        tables.scaled_images: expected.SCALED,
        tables.reshaped_images: expected.RESHAPED,
        tables.one_hot_labels: expected.ONE_HOT,
        warps.digit_rotate: expected.ROTATED,
        warps.digit_zoom: expected.ZOOMED,
        warps.digit_shift: expected.SHIFTED,
        classifiers.digit_head_scores: expected.HEAD_SCORES,
        classifiers.digit_warp_evaluation: expected.WARP_EVALUATION,
    }
)
def test_matches_sql(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), small_dir, sql)


def test_validation_reports_errors_and_quarantines_invalid_images(spark, tmp_path):
    # Synthetic images; the first seven are deliberately invalid.
    blank = [0] * 784
    cases = [
        (1, None, ("no_pixels", None, None)),
        (1, [], ("wrong_length", 0, 0)),
        (1, [None, 256, -1], ("wrong_length", 3, 3)),
        (1, [-1, None, *blank[2:]], ("null_pixel", 784, 2)),
        (1, [None] * 784, ("null_pixel", 784, 784)),
        (10, [2**31 - 1, *blank[1:]], ("out_of_range", 784, 1)),
        (10, blank, ("bad_label", 784, 0)),
        (None, blank, ("unlabelled", 784, 0)),
        (0, [255] * 784, ("ok", 784, 0)),
    ]
    rows = [
        {"image_id": n, "label": case[0], "pixels": case[1]}
        for n, case in enumerate(cases)
    ]
    results_df = tables.validate_images(
        create_input_df(spark, "digit_images", rows), f"{tmp_path}/out"
    )
    assert [result[2:] for result in sorted(results_df.collect())] == [
        case[2] for case in cases
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out").select(
        "image_id", "label", "pixels"
    )
    assert collect_rows(quarantined_df, "image_id") == rows[:7]


@pytest.mark.parametrize(
    ("warp", "result"),
    [
        (AffineTransform(), [1, 2, 3, 4, 5, 6, 7, 8, 9]),
        (AffineTransform(col_shift=0.5), [1.5, 2.5, 3, 4.5, 5.5, 6, 7.5, 8.5, 9]),
        (AffineTransform(angle=90), [7, 4, 1, 8, 5, 2, 9, 6, 3]),
        (
            AffineTransform(row_zoom=0.5, col_zoom=0.5),
            [3, 3.5, 4, 4.5, 5, 5.5, 6, 6.5, 7],
        ),
    ],
)
def test_resample_applies_affine_transform(warp, result):
    assert np.allclose(
        resample(np.arange(1, 10)[None], np.array([warp]), (3, 3)), result
    )


def test_sampled_transforms_are_uniform_and_independent():
    epoch_samples = [
        (sample_transforms(np.arange(20_000), e, 2) - AffineTransform())
        / DEFAULT_AUGMENTATION_RANGE
        for e in (1, 2)
    ]
    samples = np.hstack(epoch_samples)
    assert abs(samples).max() <= 1
    assert (
        abs(np.sort(samples, axis=0) - np.linspace(-1, 1, 20_000)[:, None]).max() < 0.03
    )
    assert abs(np.corrcoef(samples.T) - np.eye(10)).max() < 0.03
