import random
from collections import Counter

from cartlake.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    uses_python_workers,
)


def brute_force_line_dedup(rows, window_size):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank_indices) - window_size + 1):
            window_indices = non_blank_indices[start : start + window_size]
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        remaining_lines = [line for i, line in enumerate(lines) if i not in removed]
        result[doc_id] = ("\n".join(remaining_lines), len(removed))
    return result


def test_removes_duplicate_windows_as_merged_ranges(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\na\n b \n\nc\r\nd\nmiddle\nb\nc\nd"),
        (3, "a\nb\nother"),
        (4, "a\nb\nc\nd"),
        (5, "p\nq\nr\np\nq\nr"),
    ]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert sorted(
        result_df.select("doc_id", "text", "n_removed_lines", "removed_lines").collect()
    ) == [
        (1, "a\nb\nc\nd", 0, []),
        (2, "new\nmiddle", 8, [(1, 5), (7, 9)]),
        (3, "a\nb\nother", 0, []),
        (4, "", 4, [(0, 3)]),
        (5, "p\nq\nr", 3, [(3, 5)]),
    ]
    assert not uses_python_workers(result_df)


def test_matches_brute_force_on_random_lines(spark):
    rng = random.Random(2)
    lines = ["", " ", "a", "a ", *"bcdefg"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(60)]
    result_rows = remove_repeated_lines(documents(spark, rows)).collect()
    assert {
        row.doc_id: (row.text, row.n_removed_lines) for row in result_rows
    } == brute_force_line_dedup(rows, 3)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    duplicate_rows = [(7, "u\nv\nw"), (7, "u\nv\nw"), (None, "k\nl\nm")]
    rows = [
        *EDGE_CASE_ROWS,
        *duplicate_rows,
        (8, "k\nl\nm"),
        (999, LONG_TEXT + "\nend"),
    ]
    result_df = remove_repeated_lines(
        documents(spark, rows).selectExpr("*", "1 AS N_REMOVED_LINES")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_removed_lines",
        "removed_lines",
    ]
    expected = [*EDGE_CASE_ROWS, *duplicate_rows, (8, ""), (999, "end")]
    extras = ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    assert Counter(row[:-2] for row in result_df.collect()) == Counter(
        row + extras for row in expected
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
