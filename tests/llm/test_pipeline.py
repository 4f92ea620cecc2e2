from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from cartlake.errors import BadInputError
from cartlake.llm import recipe
from cartlake.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import get_parquet_mtimes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ka lo mi ne su ta", "bb": "sch ung ei ü ber keit"}
FOOTER = "\n".join(generate_text(f"footer {n}", 6, SYLLABLES["aa"]) for n in range(3))


def generate_document_text(doc_id):
    return generate_text(doc_id, 150, SYLLABLES["bb" if doc_id % 2 else "aa"])


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input rows and each stage's output for a corpus that exercises every stage."""
    rows = [
        (n, generate_document_text(n), "bb" if n % 2 else "aa", f"s{min(n % 5, 2)}")
        for n in range(100)
    ]
    rows += [
        (100, f"{generate_document_text(100)}\n{FOOTER}", "aa", None),
        (102, f"{generate_document_text(102)}\n{FOOTER}", None, "s1"),
        (104, FOOTER, "aa", "s1"),
        (106, generate_document_text(6) + " kalo", "aa", "s1"),
        (108, generate_document_text(8), "aa", "s1"),
        (110, "1234 5678", "aa", "s1"),
        (None, generate_document_text(112), "aa", "s1"),
        rows[10],
        *((doc_id, text, None, None) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs_df = documents(
        spark, [(*row, row[1] and len(row[1]) or None) for row in rows], SCHEMA
    )
    docs_df = docs_df.selectExpr(
        "*", "7 AS rejected", "7 AS kept", "7 AS n_removed_lines"
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def lost(stages, before, after):
    id_counts = [
        Counter(row.doc_id for row in stages[name]) for name in (before, after)
    ]
    assert not id_counts[1] - id_counts[0]
    return set(id_counts[0] - id_counts[1])


def test_language_id_drops_documents_with_undetermined_language(stages):
    dropped_ids = lost(stages, "input", "language_id")
    assert {110, 900, 901, 902} <= dropped_ids <= {110, *dict(EDGE_CASE_ROWS)}


def test_line_dedup_removes_duplicate_lines_and_updates_n_chars(stages):
    rows_by_id = {row.doc_id: row for row in stages["line_dedup"]}
    assert lost(stages, "language_id", "line_dedup") == {104}
    assert rows_by_id[100].text.endswith(FOOTER) and rows_by_id[
        102
    ].text == generate_document_text(102)
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())


def test_keeps_one_document_per_near_duplicate_group(stages):
    assert lost(stages, "line_dedup", "near_duplicates") - {903} == {10, 106, 108}
    assert {6, 8, 10, None} <= {row.doc_id for row in stages["near_duplicates"]}


def test_source_mix_is_sampled_and_fully_tokenized(stages):
    assert lost(stages, "near_duplicates", "source_mix") and stages["source_mix"]
    assert not lost(stages, "source_mix", "sentence_pieces")
    assert all(row.lossless and row.token_ids for row in stages["sentence_pieces"])


def test_preserves_extra_column_order_and_values(stages):
    input_row = stages["input"][0]
    for name, _ in corpus_pipeline.STAGES[:-1]:
        for row in stages[name]:
            assert row.__fields__ == input_row.__fields__ and row[5:] == input_row[5:]


@pytest.mark.parametrize("name", ["line_dedup", "near_duplicates", "source_mix"])
def test_downstream_stages_handle_edge_case_rows(spark, name):
    docs_df = documents(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA
    )
    result_rows = set(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused").collect()
    )
    assert result_rows <= set(docs_df.collect()) and (
        name == "source_mix" or len(result_rows) == len(set(EDGE_CASE_ROWS))
    )


@pytest.mark.parametrize("name", ["source_mix", "sentence_pieces"])
def test_sampling_stages_are_deterministic_under_task_retries(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(n, generate_document_text(n), "aa", f"s{n % 3}", 1) for n in range(40)]
    stable_df = spark.createDataFrame(rows, SCHEMA)
    flaky_df = stable_df.repartition(2).mapInArrow(fail_first_attempt, SCHEMA)
    expected, actual = (
        sorted(stage(spark, df, "unused").collect()) for df in (stable_df, flaky_df)
    )
    assert expected and expected == actual


def test_rows_with_duplicate_or_null_ids_are_sampled_independently(spark):
    rows = [
        ([None, 7, n][n % 3], f"text {n}", "aa", f"s{n % 3}", 1) for n in range(6000)
    ]
    sampled_df = corpus_pipeline.mix_sources(
        spark, documents(spark, rows, SCHEMA), "unused"
    )
    expected = dict.fromkeys(["s0", "s1", "s2"], 2000 * recipe.SAMPLE_FRACTION)
    assert dict(sampled_df.groupBy("source").count().collect()) == pytest.approx(
        expected, rel=0.06
    )


def test_interrupted_run_resumes_after_completed_stages(spark, tmp_path, monkeypatch):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.selectExpr("string(raise_error('made-up crash'))")

    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "run")
    rows = [
        (n, generate_document_text(n % 16), "bb" if n % 2 else "aa", "s", 1)
        for n in range(20)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    patched_stages = [*corpus_pipeline.STAGES[:2], ("near_duplicates", failing_stage)]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(corpus_pipeline, "STAGES", patched_stages)
        corpus_pipeline.run_resumable(spark, data_dir, output_dir)
    mtimes_before = get_parquet_mtimes(output_dir)
    resumed_rows = sorted(
        corpus_pipeline.run_resumable(spark, data_dir, output_dir).collect()
    )
    assert resumed_rows and resumed_rows == sorted(
        corpus_pipeline.run(spark, data_dir).collect()
    )
    written_stages = {
        file.split("/")[0]
        for file, _ in get_parquet_mtimes(output_dir).items() - mtimes_before.items()
    }
    assert written_stages == {"near_duplicates", "source_mix", "sentence_pieces"}

    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(BadInputError, match="holds a run over"):
        corpus_pipeline.run_resumable(spark, str(tmp_path), output_dir)


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
