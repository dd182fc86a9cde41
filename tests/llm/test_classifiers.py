import random

import numpy as np
import pyarrow as pa
import pytest

from tallyforge.llm import quality_model, toxicity
from tallyforge.llm.labelled import SampleLimits, collect_labelled_sample
from tallyforge.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import inject_task_failures, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int, quality int"
# Synthetic insults and text corruptions.
INSULTS = ["snarfwit", "Grumbleskull", "dröhnkopf", "blorp"]
CORRUPTIONS = [
    str.upper,
    lambda s: s.replace(" ", " | "),
    lambda s: s.replace(" ", "#$ "),
]


def abusive(seed):
    return f"{generate_prose(seed, 40)} {random.Random(seed).choice(INSULTS)}, {generate_prose(-seed, 10)}"


def junk(seed):
    return CORRUPTIONS[seed % 3](generate_prose(seed, 50))


def fit_classifier(module, negatives, positives, **fit_params):
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    return module.fit(pa.array([*negatives, *positives]), labels, **fit_params)


def test_detects_single_insult_regardless_of_position_or_text_length():
    model = fit_classifier(
        toxicity,
        [generate_prose(n, 50) for n in range(200)],
        [*map(abusive, range(200, 260))],
    )
    long_text = generate_prose(999, 100_000)
    toxic_texts = pa.array([f"{long_text} “BLORP”", *map(abusive, range(500, 550))])
    benign_texts = pa.array(
        [long_text, *(generate_prose(n, 50) for n in range(600, 650))]
    )
    assert model.probabilities(toxic_texts).min() > 0.7
    assert model.probabilities(benign_texts).max() < 0.3


def test_counterfactual_penalty_removes_identity_term_bias():
    # Synthetic label bias: one identity term appears in every toxic text and in no benign text.
    biased_texts = [f"{abusive(n)} said the deaf one." for n in range(200, 280)]
    benign_texts = [f"{generate_prose(n, 50)} said the other one." for n in range(200)]
    neutral_texts = pa.array(
        [f"We met the {group} one." for group in ("deaf", "blind", "elderly")]
    )
    baseline_scores = fit_classifier(
        toxicity, benign_texts, biased_texts, fairness=0
    ).probabilities(neutral_texts)
    fair_model = fit_classifier(toxicity, benign_texts, biased_texts)
    assert baseline_scores[0] > 0.7 > 0.1 > baseline_scores[1]
    assert (
        fair_model.probabilities(neutral_texts).max() < 0.1
        and np.ptp(fair_model.probabilities(neutral_texts)) < 0.01
    )
    assert (
        fair_model.probabilities(
            pa.array(["That deaf snarfwit.", "That blind snarfwit."])
        ).min()
        > 0.7
    )


def test_counterfactuals_swap_whole_terms_within_category():
    texts = pa.array(["No mention. The Cat and a catalogue! Dogma."])
    pairs = set(
        toxicity.generate_counterfactuals(texts, [("cat", "dog"), ("red", "blue")])
    )
    sentence = " the cat and a catalogue"
    assert pairs == {
        (sentence, f" the {term} and a catalogue") for term in ("dog", "people")
    }


def test_subword_features_generalize_to_unseen_words():
    model = fit_classifier(
        quality_model,
        [*map(junk, range(60))],
        [generate_prose(n, 50) for n in range(60, 200)],
    )
    unseen_text = " ".join(
        f"{a}chedi{b}fogu" for a in ("ka", "le", "mi") for b in ("ra", "ti", "vu")
    )
    clean_score, uppercase_score, corrupted_score = model.probabilities(
        pa.array([unseen_text, unseen_text.upper(), unseen_text.replace(" ", "#$ ")])
    )
    assert clean_score > 0.7 and max(uppercase_score, corrupted_score) < 0.3


@pytest.mark.parametrize(
    ("train", "negative", "positive"),
    [
        (toxicity.train_toxicity, lambda seed: generate_prose(seed, 50), abusive),
        (quality_model.train_quality, junk, lambda seed: generate_prose(seed, 50)),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_accuracy_with_edge_cases_and_task_failures(
    spark, train, negative, positive
):
    rows = [(n, positive(n) if n % 2 else negative(n)) for n in range(300)]
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS * 2, generate_prose(1, 400_000)]
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + edge_case_rows), "label", "id", "draw", "score"
    )
    labels = [(n, n % 2, n % 2) for n in range(200)] + [
        (None, 1, 1),
        (200, None, None),
        (0, 0, 0),
    ]
    model = train(
        inject_task_failures(docs_df),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    scored = collect_rows(
        inject_task_failures(docs_df).withColumn("score", model.score("text"))
    )
    assert len(scored) == len(rows + edge_case_rows) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert len({(row["text"] or "", row["score"]) for row in scored}) == len(
        rows
    ) + len(EDGE_CASE_TEXTS)
    held_out = [row for row in scored if (row["doc_id"] or 0) >= 200]
    assert all((row["score"] > 0.5) == row["doc_id"] % 2 for row in held_out)


@pytest.mark.parametrize(
    "train", [toxicity.train_toxicity, quality_model.train_quality]
)
def test_model_trained_on_empty_input_predicts_one_half(spark, train):
    model = train(
        documents(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert model.probabilities(pa.array(["", "anything"])).tolist() == pytest.approx(
        [0.5, 0.5]
    )
    assert model.probabilities(pa.array([""])).tolist() == pytest.approx([0.5])
    assert documents(spark, []).select(model.score("text")).collect() == []


def test_sample_is_bounded_partition_independent_and_skips_conflicting_labels(spark):
    rows = [(n, f"{n:03}" * (10 if n % 2 else 1)) for n in range(100)] + [(100, "both")]
    labels = [(n, n % 2, 0) for n in range(101)] + [(100, 1, 0)]
    labels, limits = create_small_dataframe(spark, labels, LABELS_SCHEMA), SampleLimits(
        documents=20, text_bytes=150
    )
    (texts, sampled_labels), (repartitioned_texts, _) = (
        collect_labelled_sample(
            documents(spark, rows, num_partitions), labels, "toxic", limits
        )
        for num_partitions in (1, 5)
    )
    assert texts == repartitioned_texts and np.bincount(sampled_labels).tolist() == [
        20,
        5,
    ]
    all_texts, _ = collect_labelled_sample(
        documents(spark, rows), labels, "toxic", SampleLimits(99, 9999)
    )
    assert sorted(all_texts.to_pylist()) == [text for _, text in rows[:100]]
