"""Small test corpora. All prose is synthetic: random syllables rather than a real language."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "size rank host kept kept_text row_key spans start length item place prefix draw stratum "
    "document copies target content load pivot label score rule features piece _slot"
).split()

_SYLLABLES = "ba ke li mo nu pé ra si tö vu wa xi yo zen dor fil gam hut".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        "four words are here",
        "no\u00a0break\u2003spaces\u0085stay inside words \U0001f600 and so does \x1f this",
        "x" * 50_000,
        "echo " * 3_000,
        generate_text(20_000, seed=999),
    ]


def make_documents_df(
    spark: SparkSession, texts: list, source: str = "web"
) -> DataFrame:
    """Create a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return spark.createDataFrame(
        [(i, text, source) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        f"'extra' AS {name}"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
