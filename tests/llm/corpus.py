"""Small test corpora and helpers. All text is synthetic."""

import random
import re

LONG_TEXT = "\n".join(
    f"line {n} of a very long text, ünï {n * n}" for n in range(20_000)
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c "),
    (903, "one"),
    (903, "one"),
    (None, "a row without an id"),
    (904, "😀 émoji\xa0and ▁marks\x00 日本語  twice  \r\n"),
    (905, "x" * 20_000),
    (906, LONG_TEXT),
]

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "size",
    "block",
    "ranges",
    "verdict",
    "tokens",
    "candidates",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, syllables="ka lo mi ne su ta ri po"):
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
