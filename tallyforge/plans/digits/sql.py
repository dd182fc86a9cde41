"""DuckDB SQL reference queries for the image jobs."""

from tallyforge.plans.evaluation.sql import build_clipped_loss_sql

_BAD_PIXEL_COUNT = "len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255))"
IS_VALID_IMAGE = f"len(pixels) = 784 AND {_BAD_PIXEL_COUNT} = 0"
_VALID_IMAGES = f"(SELECT * FROM digit_images WHERE {IS_VALID_IMAGE})"

VALIDATION = f"""
    SELECT image_id,
        CASE WHEN pixels IS NULL THEN 'no_pixels'
             WHEN len(pixels) <> 784 THEN 'wrong_length'
             WHEN list_count(pixels) < 784 THEN 'null_pixel'
             WHEN {_BAD_PIXEL_COUNT} > 0 THEN 'out_of_range'
             WHEN label < 0 OR label > 9 THEN 'bad_label'
             WHEN label IS NULL THEN 'unlabelled'
             ELSE 'ok' END AS status,
        len(pixels) AS pixel_count, {_BAD_PIXEL_COUNT} AS bad_pixels
    FROM digit_images"""

SCALED = f"SELECT image_id, list_transform(pixels, lambda p: p / 255) AS pixels FROM {_VALID_IMAGES}"

RESHAPED = f"""
    SELECT image_id, list_transform(range(28), lambda r:
        list_transform(pixels[28 * r + 1:28 * r + 28], lambda p: [p])) AS image
    FROM {_VALID_IMAGES}"""

ONE_HOT = """
    SELECT image_id, label, CASE WHEN label BETWEEN 0 AND 9
        THEN list_transform(range(10), lambda k: (k = label)::DOUBLE) END AS one_hot
    FROM digit_images"""


def _build_warp_sql(params: dict[str, str], row: str, col: str) -> str:
    """Build a warp query where the pixel at ``u``, ``v`` from the centre samples ``row``, ``col``."""
    names = ", ".join(params)
    variants = ", ".join(
        f"unnest({values}) AS {name}" for name, values in params.items()
    )
    return f"""
        WITH points AS (
            SELECT *, place // 28 - 13.5e0 AS u, place % 28 - 13.5e0 AS v,
                least(greatest(13.5e0 + {row}, 0), 27) AS r,
                least(greatest(13.5e0 + {col}, 0), 27) AS c
            FROM (SELECT *, unnest(range(784)) AS place FROM (SELECT {variants}))),
        taps AS (
            SELECT {names}, place, (28 * near_r + near_c)::BIGINT AS source,
                (1 - abs(r - near_r)) * (1 - abs(c - near_c)) AS weight
            FROM (
                SELECT *, floor(r) + unnest([0, 0, 1, 1]) AS near_r,
                    floor(c) + unnest([0, 1, 0, 1]) AS near_c
                FROM points)
            WHERE near_r <= 27 AND near_c <= 27),
        inputs AS (
            SELECT image_id, label, unnest(range(784)) AS source, unnest(pixels) AS ink
            FROM {_VALID_IMAGES}),
        outputs AS (
            SELECT image_id, {names}, label, place, round(sum(weight * ink) / 255, 6) AS ink
            FROM inputs JOIN taps USING (source) GROUP BY ALL)
        SELECT image_id, {names}, label, list(ink ORDER BY place) AS pixels
        FROM outputs GROUP BY ALL"""


ROTATED = _build_warp_sql(
    {"angle": "[-10, 10]"},
    "u * cos(radians(angle)) - v * sin(radians(angle))",
    "u * sin(radians(angle)) + v * cos(radians(angle))",
)
ZOOMED = _build_warp_sql(
    {"row_zoom": "[0.9e0, 1.1e0]", "col_zoom": "[1.1e0, 0.9e0]"},
    "row_zoom * u",
    "col_zoom * v",
)
SHIFTED = _build_warp_sql(
    {"row_shift": "[2.8e0, -2.8e0]", "col_shift": "[-2.8e0, 2.8e0]"},
    "u + row_shift",
    "v + col_shift",
)


def build_head_scores_sql(images: str, full_ink: int = 255) -> str:
    """Build a subquery adding the supplied dense layer's probability and prediction to ``images``."""
    logits = ", ".join(
        f"""list_dot_product(x, (
                SELECT weights[{k}:7840:10] FROM layer_weights WHERE tensor = 'digit_head/kernel'))
            + (SELECT weights[{k}] FROM layer_weights WHERE tensor = 'digit_head/bias')"""
        for k in range(1, 11)
    )
    return f"""(
        SELECT * EXCLUDE (z, powers),
            list_transform(powers, lambda p: p / list_sum(powers)) AS probability,
            list_position(list_transform(z, lambda s: s >= list_max(z) - 1e-9), true) - 1
                AS prediction
        FROM (
            SELECT *, list_transform(z, lambda s: exp(s - list_max(z))) AS powers
            FROM (
                SELECT * EXCLUDE (pixels, x), [{logits}] AS z
                FROM (SELECT *, list_transform(pixels, lambda p: p / {full_ink}) AS x
                      FROM {images}))))"""


HEAD_SCORES = f"SELECT image_id, label, probability, prediction FROM {build_head_scores_sql(_VALID_IMAGES)}"

_VARIANTS = f"""(
    SELECT 'none' AS warp, label, list_transform(pixels, lambda p: p / 255) AS pixels FROM {_VALID_IMAGES}
    UNION ALL SELECT 'rotate', label, pixels FROM ({ROTATED})
    UNION ALL SELECT 'zoom', label, pixels FROM ({ZOOMED})
    UNION ALL SELECT 'shift', label, pixels FROM ({SHIFTED}))"""

WARP_EVALUATION = f"""
    SELECT warp, count(*) AS examples, avg((prediction = label)::INT) AS accuracy,
        avg({build_clipped_loss_sql("probability[label + 1]")}) AS cross_entropy
    FROM {build_head_scores_sql(_VARIANTS, full_ink=1)} WHERE label BETWEEN 0 AND 9 GROUP BY warp"""
