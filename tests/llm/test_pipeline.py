"""The toxic text, low-quality text and card number in these tests are synthetic."""

import json
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from rosterspark.llm import __main__ as operators
from rosterspark.llm.pseudonyms import SECRET_CONFIG_KEY
from rosterspark.llm.queries import BYTE_TOKENIZER
from rosterspark.llm.stages import compute_fingerprint, run_stages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, library, prose, unpack_ids
from tests.llm.test_toxicity import insulting
from tests.support import assert_same_rows, make_df, rows

CARD = "4111111111111111"


def write_tables(spark, tables_dir, records, labels):
    documents(spark, records).write.parquet(f"{tables_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {i: prose(rng, rng.randint(80, 900)) for i in range(150)} | {
        150: f"{prose(rng, 90)} {CARD}"
    }
    clean[151] = prose(rng, 40_000)
    toxic = {i: insulting(rng, 150) for i in range(200, 260)}
    low_quality = {i: prose(rng, 150).replace(" ", "### ") for i in range(300, 360)}
    duplicates = [
        (400, clean[1]),
        (401, f"{clean[2]} and so on"),
        (3, clean[3]),
        (None, clean[4]),
    ]
    records = [
        *(clean | toxic | low_quality).items(),
        *duplicates,
        *enumerate(EDGE_CASE_TEXTS, start=500),
    ]
    labels = [
        (i, int(i not in low_quality), int(i in toxic))
        for i in clean | toxic | low_quality
        if i % 3
    ]

    ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, records, labels))
        .orderBy("start")
        .collect()
    ):
        ids_by_doc[piece.doc_id] += unpack_ids(piece.ids)
    texts = {
        doc_id: library(BYTE_TOKENIZER).decode(ids[:-1])
        for doc_id, ids in ids_by_doc.items()
    }
    pseudonym = texts[150][-len(CARD) :]
    assert pseudonym != CARD and texts == clean | {
        150: clean[150].replace(CARD, pseudonym)
    }


@pytest.mark.parametrize(
    "records", [[], [(None, None), (1, ""), (1, ""), (2, "word " * 60)]]
)
def test_stages_handle_edge_cases_and_preserve_schema_until_packing(
    spark, tmp_path, records
):
    tables_dir = write_tables(
        spark, tmp_path, records, [(None, None, None), (1, 0, 1), (2, 1, 0)]
    )
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    *filtered_dfs, packed_df = (
        stage(spark, docs, tables_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        df.dtypes == docs.dtypes and len(df.collect()) <= len(records)
        for df in filtered_dfs
    )
    assert packed_df.count() == len(records)


def test_resumes_from_failed_stage(spark, small_tables, tmp_path, monkeypatch):
    started_stages = []
    stages = corpus_pipeline.STAGES
    work_dir = str(tmp_path / "work")

    def run_pipeline(failing_stage):
        def wrap_stage(name, stage):
            def wrapper(spark, docs, sf_dir):
                started_stages.append(name)
                return stage(spark, docs, sf_dir).filter(
                    f"assert_true({name != failing_stage} OR doc_id < 0, 'lost') IS NULL"
                )

            return name, wrapper

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [wrap_stage(*stage) for stage in stages]
        )
        return corpus_pipeline.run(spark, small_tables, work_dir)

    with pytest.raises(Exception, match="lost"):
        run_pipeline("pii")
    resumed_df = run_pipeline(None)
    rerun_df = run_pipeline(None)
    assert started_stages == [
        "toxicity",
        "quality_rules",
        "near_duplicates",
        "pii",
        "pii",
        "packing",
    ]
    assert_same_rows(rerun_df, resumed_df)

    manifests = {
        manifest["stage"]: manifest
        for manifest in (
            json.loads(file.read_text()) for file in tmp_path.glob("work/*.json")
        )
    }
    stage_outputs = {
        name: spark.read.parquet(f"{work_dir}/{manifests[name]['table']}")
        for name, _ in stages
    }
    assert all(
        df.count() == manifests[name]["rows"] > 0 for name, df in stage_outputs.items()
    )
    expected_df = corpus_pipeline.replace_personal_data(
        spark, stage_outputs["near_duplicates"], small_tables
    )
    assert_same_rows(stage_outputs["pii"], expected_df)


def test_reruns_stages_when_input_files_or_settings_change(spark, tmp_path):
    path, calls = str(tmp_path / "table"), []

    def duplicate_rows(df):
        calls.append(True)
        return df.union(df)

    def run_and_count(setting):
        df = spark.read.parquet(path)
        stages = [("one", duplicate_rows), ("two", duplicate_rows)]
        _, manifests = run_stages(
            df, stages, str(tmp_path), compute_fingerprint([df], setting)
        )
        return [manifest.rows for manifest in manifests], len(calls)

    spark.range(2).write.parquet(path)
    assert [run_and_count("a"), run_and_count("a"), run_and_count("b")] == [
        ([4, 8], 2),
        ([4, 8], 2),
        ([4, 8], 4),
    ]
    spark.range(1).write.parquet(path, mode="append")
    assert run_and_count("a") == ([6, 12], 6)


def test_pseudonymization_updates_character_count(spark):
    texts = [f"born on {day} September 1990" for day in range(1, 9)]
    df = make_df(
        spark,
        "text string, n_chars long",
        [*((text, len(text)) for text in texts), (None, 5)],
    )
    replaced = rows(corpus_pipeline.replace_personal_data(spark, df, ""))
    assert (
        all(count == len(text or "12345") for text, count in replaced)
        and len({count for _, count in replaced}) > 2
    )


def test_cli_commands_exit_without_secret_key(spark, monkeypatch):
    commands = {
        corpus_pipeline: ["in", "out"],
        operators: ["pseudonymized_documents", "--tables", "in"],
    }
    for module, argv in commands.items():
        monkeypatch.setattr(module, "build_session", lambda: spark)
        with pytest.raises(SystemExit, match=SECRET_CONFIG_KEY):
            module.main(argv)
