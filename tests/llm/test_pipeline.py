"""Tests that each corpus pipeline stage filters out exactly the expected documents."""

import os
import random

import pytest

import corpus_pipeline
from reviewtone.operators import joins
from reviewtone.runtime import create_small_df
from reviewtone.sources.tables import write_table
from tests.llm.corpora import apply_random_edits, with_conflicting_columns
from tests.llm.test_language import SYLLABLES
from tests.llm.test_toxicity import INSULTS, label_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def planted(spark, tmp_path):
    """Write a synthetic corpus; return its path, DataFrame and the IDs each filter should drop."""
    rng, rows = random.Random(9), []
    for doc_id in range(400):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(120)]
        if doc_id % 8 == 0:
            words[50:50] = rng.choices(INSULTS, k=3)
        rows.append(
            (doc_id, " ".join(words), lang if doc_id % 50 else None, None, None)
        )
    rows += [
        (400, None, "aa", "web", 0),
        (401, "", None, "web", 0),
        (402, "12 34", "bb", "web", 5),
    ]
    near_duplicate = " ".join(apply_random_edits(rng, rows[2][1].split(), 1))
    rows += [(403, *rows[1][1:]), (404, near_duplicate, *rows[2][2:]), rows[3]]

    data_dir = str(tmp_path)
    source_df = with_conflicting_columns(create_small_df(spark, rows, DOCUMENTS_SCHEMA))
    docs = write_table(source_df, data_dir, "documents")
    write_table(
        label_table(spark, [(i, int(i % 8 == 0)) for i in range(300)]),
        data_dir,
        "labels",
    )
    return data_dir, docs, [set(range(0, 400, 8)), {400, 401, 402}, {403, 404}]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_KEYS, 1])
def test_each_stage_drops_expected_documents(
    spark, planted, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    data_dir, docs, dropped_ids_by_stage = planted
    remaining_ids = set(range(405))
    columns = docs.columns
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = write_table(stage(spark, docs, data_dir), data_dir, name)
        remaining_ids -= dropped_ids
        assert docs.columns == columns
        assert {row.doc_id for row in docs.collect()} == remaining_ids, name

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == sorted(remaining_ids)


def test_empty_corpus_retains_only_deduplication_and_packing_outputs(spark, tmp_path):
    write_table(
        create_small_df(spark, [], DOCUMENTS_SCHEMA), str(tmp_path), "documents"
    )
    write_table(label_table(spark, []), str(tmp_path), "labels")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(checkpoint_dir))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    retained_prefixes = {
        name.rpartition("-")[0] for name in set(os.listdir(checkpoint_dir)) - before
    }
    assert retained_prefixes == {"duplicates", "packing"}


def test_cli_does_not_overwrite_existing_sequences(
    spark, tmp_path, monkeypatch, capsys
):
    existing_df = write_table(spark.range(3), str(tmp_path), "sequences")
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["pack", "--data", str(tmp_path), "--output", str(tmp_path)]
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert "exists already" in capsys.readouterr().err and existing_df.count() == 3
