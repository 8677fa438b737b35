from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from reelhouse.scratch import materialize
from tests.llm.support import create_df, generate_words, records
from tests.support import assert_rows

# The trailing column names collide with columns added by the operators.
DOCUMENT_SCHEMA = (
    "text string, doc_id long, source string, score string, size int, document int"
)
LABEL_SCHEMA = "doc_id long, toxic int"

CLEAN = range(150)
TOXIC = range(150, 200)
COPIES = range(200, 220)
BLANK = (220, 221)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: " ".join(generate_words(rng, rng.randint(60, 120))) for n in (*CLEAN, *TOXIC)
    }
    # Append synthetic toxic terms.
    texts |= {n: f"{texts[n]} grax drek" for n in TOXIC}
    texts |= {n: texts[n % 10] + " more" * (n >= 210) for n in COPIES}
    texts |= dict(zip(BLANK, (None, "")))
    rows = [
        (text, n, ("a", "b", None)[n % 3], "kept", 1, 2) for n, text in texts.items()
    ]
    create_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = [(n, int(n in TOXIC)) for n in range(0, 200, 2)]
    create_df(spark, LABEL_SCHEMA, labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        results[name] = records(documents_df)
    return results


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_filters_drop_only_toxic_and_duplicate_documents(outputs):
    assert ids(outputs["toxicity"]) == Counter([*CLEAN, *COPIES, *BLANK])
    assert ids(outputs["near_duplicates"]) == Counter([*CLEAN, *BLANK])


def test_mixing_increases_word_count_by_50_percent(outputs):
    words_before, words_after = (
        sum(len((row["text"] or "").split()) for row in outputs[stage])
        for stage in ("near_duplicates", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert set(ids(outputs["mixing"]).values()) == {1, 2}


def test_stages_preserve_input_columns(outputs):
    for stage in ("toxicity", "near_duplicates", "mixing"):
        for row in outputs[stage]:
            assert list(row) == [
                "text",
                "doc_id",
                "source",
                "score",
                "size",
                "document",
            ]
            assert list(row.values())[3:] == ["kept", 1, 2]


def test_every_mixed_row_is_packed_with_valid_token_checksums(outputs):
    chunks = outputs["packing"]
    assert ids(chunk for chunk in chunks if chunk["start"] == 0) == ids(
        outputs["mixing"]
    )
    assert all(zlib.crc32(chunk["ids"]) == chunk["ids_crc32"] for chunk in chunks)


def test_run_matches_stages_applied_in_order(spark, corpus_dir, outputs):
    assert_rows(
        corpus_pipeline.run(spark, corpus_dir), map(dict.values, outputs["packing"])
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])


def test_downstream_stages_handle_duplicate_rows_null_ids_and_long_texts(
    spark, corpus_dir
):
    long_text = " ".join(map(str, range(60_000)))
    rows = [
        ("a b", 1),
        ("a b", 1),
        ("A  B", 2),
        ("c", None),
        ("c", None),
        (None, 3),
        (long_text, 4),
    ]
    documents_df = create_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, None, None, None) for row in rows]
    )
    deduped_df = materialize(
        corpus_pipeline.drop_near_duplicates(spark, documents_df, corpus_dir)
    )
    assert_rows(
        deduped_df.select("text", "doc_id"),
        [("a b", 1), ("c", None), (None, 3), (long_text, 4)],
    )
    mixed_df = materialize(corpus_pipeline.mix_sources(spark, deduped_df, corpus_dir))
    first_chunks_df = corpus_pipeline.pack_sequences(
        spark, mixed_df, corpus_dir
    ).filter("start = 0")
    assert set(ids(records(mixed_df))) == {1, None, 3, 4}
    assert ids(records(first_chunks_df)) == ids(records(mixed_df))
