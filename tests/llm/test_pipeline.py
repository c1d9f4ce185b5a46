"""Test that each pipeline stage removes its target content and preserves clean documents. All texts are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tankledger.cli import main
from tankledger.llm import queries
from tankledger.sources.scratch import materialize_to_parquet
from tests.llm.corpora import documents, make_edge_case_rows, prose, table


def write_corpus(spark, corpus_dir, rows) -> str:
    labels = [(doc_id, int("glaxwit" in text)) for doc_id, text, *_ in rows[:150]]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(
        spark, [(1, prose(700, 30))] * bool(rows), "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_detects_injected_cases(spark, tmp_path):
    rows = [
        (
            n,
            prose(n, 80) + " You glaxwit." * (n % 10 == 0),
            "rare" if n % 7 == 0 else "site",
        )
        for n in range(200)
    ]
    rows += [
        (300, prose(300, 3000)),
        (301, prose(300, 3001)),
        (302, rows[1][1]),
        (303, f"Quiz: {prose(700, 30)} Done."),
    ]
    rows += [(304, "Mail jo@example.org today"), *make_edge_case_rows()]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs, removed = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_to_parquet(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        docs, removed[name] = output_df, sorted(
            row.doc_id for row in docs.exceptAll(output_df).collect()
        )
    assert removed == dict(
        toxicity=list(range(0, 200, 10)),
        near_duplicates=[301, 302, 9001, 9002, 9003, 9100],
        decontamination=[303],
        personal_data=[304],
    )
    assert tuple(docs.filter("doc_id = 304").select("text", "n_chars").first()) == (
        "Mail [EMAIL] today",
        18,
    )
    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {(row.doc_id, row.text) for row in mixed_rows} < {
        (row.doc_id, row.text) for row in docs.collect()
    }
    assert {row.source for row in mixed_rows if row.epoch} == {"rare"}


def test_stages_process_long_texts_without_truncation(spark, tmp_path):
    suffixes = ["You glaxwit.", "", f"Quiz: {prose(700, 30)}", "Mail jo@example.org"]
    rows = [(n, prose(n, 80) + " You glaxwit." * (n % 10 == 0)) for n in range(150)]
    rows += [
        (400 + n, f"{prose(400 + n, 150_000)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    mixed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [*rows, (404, f"{rows[-3][1]} more")])
    )
    long_docs = mixed_df.filter("doc_id >= 400").selectExpr(
        "doc_id", "endswith(text, '[EMAIL]')"
    )
    assert sorted(long_docs.collect()) == [(401, False), (403, True)]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "command", ["license_notices", "personal_data", "backoff_scores"]
)
def test_command_handles_invalid_utf8(spark, tmp_path, command):
    spark.sql("SELECT 1L AS doc_id, string(X'61FF20C3') AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            command,
            str(tmp_path),
            "--local",
            "8",
            "--save",
            f"{tmp_path}/result",
            "--show",
            "0",
        ],
        [queries],
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
