"""Small synthetic tables with a known signal and edge cases, for training and sampling jobs."""

import numpy as np

from tallyforge.models.convnet import Convnet
from tallyforge.sources.tensors import tensors_to_arrow
from tallyforge.sources.vocabulary import SPECIAL_TOKENS

FIRST_ID = 2**40
DISASTER_WORDS = "fire flood burning quake rescued".split()
NON_DISASTER_WORDS = "pizza song dancing cat waited".split()


def generate_patients(rng):
    """Generate patients whose stroke probability increases with age and glucose level."""
    rows = []
    for _ in range(600):
        age = int(rng.integers(1, 90))
        glucose = int(rng.integers(60, 250))
        rows.append(
            {
                "gender": str(rng.choice(["a", "b"])),
                "age": age,
                "hypertension": int(rng.integers(2)),
                "heart_disease": 0,
                "ever_married": "Yes" if age > 30 else "No",
                "work_type": str(rng.choice(["Private", "private", "", "é"])),
                "residence_type": str(rng.choice(["Urban", "Rural"])),
                "avg_glucose_level": glucose,
                "bmi": int(rng.integers(15, 45)),
                "smoking_status": str(rng.choice(["never", "smokes"])),
                "stroke": int(age + glucose / 5 + rng.normal(0, 3) > 95),
            }
        )
    edge_cases = [
        {},
        {"bmi": None},
        {"gender": None},
        {"stroke": 2},
        {"stroke": None},
        {"bmi": 900},
    ]
    rows += [rows[0] | overrides for overrides in edge_cases] + [{}]
    return [row | {"patient_id": FIRST_ID + n} for n, row in enumerate(rows)]


def generate_tweets(rng):
    """Generate tweets where the disaster class favours different words and has more URLs."""
    rows = []
    for target in rng.integers(2, size=500).tolist():
        words = [
            *rng.choice(DISASTER_WORDS if target else NON_DISASTER_WORDS, 3),
            "the",
        ]
        words += [rng.choice(DISASTER_WORDS + NON_DISASTER_WORDS)]
        words += ["http://x.example"] * (rng.random() < 0.15 + 0.7 * target)
        rows.append({"keyword": "a%20b", "text": " ".join(words), "target": target})
    rows += [
        {"text": text, "target": 0}
        for text in (None, "", " ", "The!", "火", "cat " * 3000)
    ]
    rows += [rows[0] | {"target": target} for target in (0, 1, None, 2, -1)] + [{}]
    return [row | {"tweet_id": FIRST_ID + n} for n, row in enumerate(rows)]


def tweet_states(rng, tweets):
    """Generate hidden states whose first vector is centred on the tweet's label."""
    invalid_states = [None, [], [None], [[0.0] * 15], [[None] * 16]]
    rows = [
        {
            "tweet_id": tweet["tweet_id"],
            "states": [rng.normal(tweet["target"], 1, 16).tolist(), []],
        }
        for tweet in tweets[len(invalid_states) : 300]
    ]
    rows += [
        {"tweet_id": FIRST_ID + n, "states": states}
        for n, states in enumerate(invalid_states)
    ]
    return [*rows, rows[0], rows[0] | {"tweet_id": -1}]


def digit_images(rng):
    """Generate noisy images: one cell of a 3x3 grid for labels 0-8, two opposite corners for 9."""
    rows = []
    for label in list(range(10)) * 20:
        cells = np.zeros(9, int)
        cells[[label] if label < 9 else [0, 8]] = 200
        image = np.pad(np.kron(cells.reshape(3, 3), np.ones((8, 8), int)), 2)
        noisy_pixels = image.ravel() + rng.integers(20, size=784)
        rows.append({"label": label, "pixels": noisy_pixels.tolist()})
    valid = rows[0]["pixels"]
    edge_cases = [None, [], valid[1:], [None, *valid[1:]], [256, *valid[1:]], [0] * 784]
    rows += [{"label": 0, "pixels": pixels} for pixels in edge_cases]
    rows += [{"label": label, "pixels": valid} for label in (0, None, -1, 10)]
    return [row | {"image_id": FIRST_ID + n} for n, row in enumerate(rows)]


def generate_convnet_weights(rng):
    """Generate random kernels scaled by fan-in, and positive values for all other tensors."""
    return {
        name: (
            rng.normal(0, np.prod(shape[:-1]) ** -0.5, shape)
            if name.endswith("kernel")
            else rng.uniform(0.2, 1, shape)
        )
        for name, shape in Convnet.tensor_shapes().items()
    }


def generate_all_tables():
    """Generate every input table for the ML jobs as a list of row dicts."""
    rng = np.random.default_rng(0)
    tweets = generate_tweets(rng)
    tokens = [
        *SPECIAL_TOKENS,
        *DISASTER_WORDS,
        *NON_DISASTER_WORDS,
        "burn",
        "rescue",
        "http",
        "##xexample",
    ]
    return {
        "patients": generate_patients(rng),
        "tweets": tweets,
        "tweet_states": tweet_states(rng, tweets),
        "digit_images": digit_images(rng),
        "stop_words": [{"word": "the"}],
        "verb_lexicon": [{"word": "burn"}, {"word": "rescue"}],
        "subword_vocab": [
            {"token": t, "token_id": FIRST_ID - 7 * n} for n, t in enumerate(tokens)
        ],
        "layer_weights": tensors_to_arrow(generate_convnet_weights(rng)).to_pylist(),
    }
