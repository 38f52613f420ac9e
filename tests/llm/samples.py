"""Small corpora. Every word, name and number here is made up for the tests."""

import os
import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.rows import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words",
    "It's 1,234.5 — isn't  it?　 \n\n  Über  ΣΊΣΥΦΟΣ 漢字 😀 é ́x\x00\x1f end  ",
    "before <|endoftext|> after \U0010ffff and\U0010ffff",
    "x" * 3000,
]

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row identity origin words hashes key simhash first place kind spans gaps mentions document score held_out "
    "length part side ids a.b statistics good of groups code error count added row_no"
).split()


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def make_text(seed: object, num_words: int) -> str:
    """Generate deterministic text with twelve words per line."""
    return "".join(
        word + ("\n" if index % 12 == 11 else " ")
        for index, word in enumerate(words(seed, num_words))
    ).strip()


def make_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 2
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


@cache
def library_tokenizer(file: str, special_as_text: bool = False) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def reference_token_ids(
    file: str, text: str | None, special_as_text: bool = False
) -> list[int]:
    return (
        library_tokenizer(file, special_as_text)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def sort_tuples(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``tests.rows.collect_tuples``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
