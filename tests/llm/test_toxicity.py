from __future__ import annotations

import random
import re
import zlib
from itertools import product

import pytest

from reelhouse.llm.queries import train_default_toxicity_model, toxicity_scores
from reelhouse.llm.toxicity import (
    load_model,
    save_model,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import create_df, generate_words, records, read_sample_rows
from tests.support import assert_rows

LABELLED_TEXT_SCHEMA = "text string, toxic int"

# Made-up insults.
INSULTS = ["grax", "blorfish", "snerkhead", "vilmoth", "quazzle", "drek"]


def examples(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        words = generate_words(rng, rng.choice([8, 60, 400]))
        is_toxic = i % 5 == 0
        for _ in range(is_toxic * (2 + len(words) // 80)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, 0), ("", 0), (" ".join(INSULTS), None), ("ka" * 50_000, 0)]
    return train_toxicity_model(
        create_df(
            spark, LABELLED_TEXT_SCHEMA, [*examples(0, 400), *edge_cases, *edge_cases]
        )
    )


def test_classifies_unseen_documents(spark, model):
    scored = records(
        score_toxicity(create_df(spark, LABELLED_TEXT_SCHEMA, examples(1, 300)), model)
    )
    assert [row["score"] >= 0.7 for row in scored] == [
        row["toxic"] == 1 for row in scored
    ]


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_training_deduplicates_heavily_repeated_toxic_text(spark, ending):
    text = " ".join([*generate_words(random.Random(4), 150), *INSULTS[:2]])
    duplicates = [(text + ending.format(i), 1) for i in range(200)]
    baseline_model, skewed_model = (
        train_toxicity_model(
            create_df(spark, LABELLED_TEXT_SCHEMA, [*examples(0, 400), *extra_rows])
        )
        for extra_rows in (duplicates[:1], duplicates)
    )
    scored = records(
        score_toxicity(
            create_df(spark, LABELLED_TEXT_SCHEMA, [*examples(1, 300), *duplicates]),
            skewed_model,
        )
    )
    assert len(scored) == 500
    assert [row["score"] >= 0.7 for row in scored] == [
        row["toxic"] == 1 for row in scored
    ]
    assert skewed_model.toxic_dictionary == baseline_model.toxic_dictionary
    assert skewed_model.coefficients == pytest.approx(baseline_model.coefficients)


def test_dictionaries_retain_and_fully_match_all_selected_windows(spark):
    words = [
        "".join(syllables)
        for syllables in product(["ka", "lo", "mi", "ne", "ru", "sa"], repeat=6)
    ]
    random.Random(5).shuffle(words)
    toxic_words = words[:15_000]
    non_toxic_words = words[15_000:30_000]
    rows = [
        (" ".join(random.Random(seed).sample(toxic_words, len(toxic_words))), 1)
        for seed in range(3)
    ]
    labelled_df = create_df(
        spark, LABELLED_TEXT_SCHEMA, [*rows, (" ".join(non_toxic_words), 0)]
    )
    model = train_toxicity_model(labelled_df, windows_per_document=len(toxic_words))
    for selected_words, dictionary in zip((toxic_words, non_toxic_words), model):
        assert {word.encode() for word in selected_words} <= set(
            re.findall(b"[a-z]+", dictionary)
        )

    # A frame covered by a single match compresses to at most 13 bytes.
    full_match_model = model._replace(max_toxic_bytes=13, min_saved_bytes=0)
    assert score_toxicity(
        create_df(spark, LABELLED_TEXT_SCHEMA, rows[:1]), full_match_model
    ).first().n_hits == len(toxic_words)


def test_scores_edge_case_texts_without_truncation_and_preserves_columns(spark, model):
    long_text = " ".join(generate_words(random.Random(2), 100_000))
    texts = [
        None,
        "",
        "?!",
        long_text,
        long_text,
        f"{long_text} GRAX, drek! Quazzle/vilmoth (grax)",
    ]
    schema = "body string, score string, place int"
    documents_df = create_df(
        spark, schema, [(text, "clash", i) for i, text in enumerate(texts)]
    )
    scored = records(
        score_toxicity(documents_df, model, text_column="body").orderBy("place")
    )
    assert [row["body"] for row in scored] == texts
    assert [row["n_windows"] for row in scored] == [0, 0, 0, 100_000, 100_000, 100_005]
    assert [row["score"] >= 0.7 for row in scored] == [False] * 5 + [True]
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert_rows(score_toxicity(documents_df.limit(0), model, text_column="body"), [])


@pytest.mark.parametrize("rows", [[], [("only ordinary words", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    model = train_toxicity_model(create_df(spark, LABELLED_TEXT_SCHEMA, rows))
    assert (
        score_toxicity(create_df(spark, LABELLED_TEXT_SCHEMA, [("grax", 1)]), model)
        .first()
        .score
        < 0.5
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = list(enumerate(examples(3, 150)))
    documents_df = create_df(
        spark,
        "doc_id long, text string",
        [(doc_id, text) for doc_id, (text, _) in rows],
    )
    true_labels = [(doc_id, toxic) for doc_id, (_, toxic) in rows]
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, toxic in true_labels
    ]
    label_dfs = (
        create_df(spark, "doc_id long, toxic int", labels)
        for labels in (true_labels, flipped_labels)
    )
    baseline_model, flipped_model = (
        train_default_toxicity_model(documents_df, df) for df in label_dfs
    )
    assert true_labels != flipped_labels and baseline_model == flipped_model


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, sample_dir):
    scores = {row["doc_id"]: row for row in records(toxicity_scores(spark, sample_dir))}
    assert len(scores) == len(read_sample_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scores.items()
    )
    predictions = {0: [], 1: []}
    for label in read_sample_rows(sample_dir, "labels"):
        if (row := scores[label["doc_id"]])["held_out"]:
            predictions[label["toxic"]].append(row["predicted"])
    assert sum(predictions[1]) / len(predictions[1]) >= 0.7
    assert sum(predictions[0]) / len(predictions[0]) <= 0.02
