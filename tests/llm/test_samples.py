import pytest

from cartlake.llm.samples import sample_by_label


def sample(df, max_texts=10, max_bytes=1000, max_labels=2):
    return sample_by_label(df, df, max_texts, max_bytes, max_labels)


@pytest.fixture
def labelled(spark):
    df = spark.range(500).selectExpr("id", "lpad(id, 5, 'x')", "id % 2")
    return df.toDF("doc_id", "text", "label")


def test_sampling_respects_limits_regardless_of_partitioning(labelled):
    by_count = sample(labelled)
    assert {label: len(set(texts)) for label, texts in by_count.items()} == {
        0: 10,
        1: 10,
    }
    by_bytes = sample(labelled.repartition(3), max_bytes=22)
    assert by_bytes == {label: texts[:4] for label, texts in by_count.items()}


def test_raises_on_too_many_labels(labelled):
    with pytest.raises(ValueError, match="2 labels"):
        sample(labelled, max_labels=1)


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    duplicates_df = spark.range(1_000_000).selectExpr(
        "id % 2 AS doc_id", "'same' AS text", "1 AS label"
    )
    assert sample(duplicates_df) == {1: [b"same"]}
