from collections import Counter

import pytest

from cartlake.llm.language import identify_language, train_dictionaries
from cartlake.llm.samples import sample_by_label
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ung ei ü ber keit",
    "cc": "да не то ко ра ни",
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [(200, None, "dd"), (201, "", "dd"), (202, "no language", None)]
    return train_dictionaries(documents(spark, rows, SCHEMA))


def get_language_predictions(spark, texts, dictionaries):
    result_df = identify_language(
        documents(spark, list(enumerate(texts))), dictionaries
    )
    return [(row.lang_pred, row.rejected) for row in sorted(result_df.collect())]


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, dictionaries):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (6, 100, 5000)]
    texts = [
        generate_text("unseen", n_words, SYLLABLES[lang]).upper()
        for lang, n_words in cases
    ]
    assert set(dictionaries) == set(SYLLABLES)
    assert get_language_predictions(spark, texts, dictionaries) == [
        (lang, False) for lang, _ in cases
    ]


def test_scores_full_text_and_rejects_unknown_script(spark, dictionaries):
    mixed_text = (
        generate_text(1, 500, SYLLABLES["aa"])
        + " "
        + generate_text(1, 4000, SYLLABLES["bb"])
    )
    unknown_text = generate_text(1, 300, "αλ φα βη τα γμ δε")
    mixed_pred, unknown_pred = get_language_predictions(
        spark, [mixed_text, unknown_text], dictionaries
    )
    assert (
        mixed_pred == ("bb", False) and unknown_pred[0] in SYLLABLES and unknown_pred[1]
    )


def test_training_uses_per_row_language_for_duplicate_ids(spark, dictionaries):
    rows = [
        (7, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    assert train_dictionaries(documents(spark, rows, SCHEMA)) == dictionaries


def test_handles_tied_single_and_missing_dictionaries(spark, dictionaries):
    texts = [generate_text(1, 50, SYLLABLES["aa"])]
    dictionary = dictionaries["aa"]
    assert get_language_predictions(
        spark, texts, {"zz": dictionary, "yy": dictionary}
    ) == [("yy", True)]
    assert get_language_predictions(spark, texts, {"aa": dictionary}) == [("aa", False)]
    assert get_language_predictions(spark, texts, {}) == [("und", True)]


def test_preserves_edge_case_rows_and_extra_columns(spark, dictionaries):
    rows = [*EDGE_CASE_ROWS, (1, "12 345 ... 😀")]
    result_df = identify_language(documents(spark, rows), dictionaries)
    result_rows = result_df.collect()
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "lang_pred",
        "score",
        "rejected",
    ]
    assert Counter(row[:2] for row in result_rows) == Counter(rows)
    assert {row.doc_id for row in result_rows if row[-3:] == ("und", 0, True)} == {
        1,
        900,
        901,
        902,
    }
    assert all(
        0 <= row.score <= 1 for row in result_rows
    ) and "Exchange" not in get_physical_plan(result_df)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [], SCHEMA)
    assert (
        train_dictionaries(empty_df) == {}
        and identify_language(empty_df, {}).collect() == []
    )


def test_sampling_respects_limits_and_ignores_ids_and_duplicates(spark):
    def sample(rows, max_labels=2):
        corpus_df = spark.createDataFrame(rows, "doc_id long, text string, label int")
        return sample_by_label(
            corpus_df, corpus_df, max_texts=5, max_bytes=100, max_labels=max_labels
        )

    rows = [(n, f"{n:02}" + "x" * 28 * (n % 2), n % 2) for n in range(40)]
    baseline = sample(rows)
    assert [len(baseline[0]), len(baseline[1])] == [5, 3]
    assert sample([(-n, *row[1:]) for n, row in enumerate(rows * 3)]) == baseline
    with pytest.raises(ValueError, match="2 labels"):
        sample(rows, max_labels=1)
