"""Pipeline from raw documents to packed training sequences, built on ``cardsieve.llm``.

Every stage takes the Spark session, the output of the previous stage, and the data directory containing
``labels`` and ``benchmark``. All stages but the last preserve the input columns, regardless of their names.
Every stage handles empty tables, null ids, duplicate rows and null or empty texts, and processes very long
texts without truncation.

``run`` returns the packing plan. ``export``, which is also the command-line entry point, writes the
sequences themselves.
"""

import argparse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import queries
from cardsieve.llm.corpus import read_table
from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.pii import replace_personal_data
from cardsieve.llm.simhash import drop_near_duplicates
from cardsieve.llm.toxicity import drop_toxic
from cardsieve.session import build_session
from cardsieve.sources.filesystem import SharedPath
from cardsieve.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labelled data. Duplicates and texts without words are kept."""
    model = queries.toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. All other rows are kept, including duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates, keeping every row. ``n_chars``, if present, is recomputed for modified texts."""
    spans_col = f"spans_{uuid.uuid4().hex}"
    pseudonymised_df = replace_personal_data(
        docs, queries.get_surrogate_key(spark), spans_col
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        pseudonymised_df = pseudonymised_df.withColumn(
            "n_chars", F.when(F.size(spans_col) > 0, length).otherwise(F.col("n_chars"))
        )
    return pseudonymised_df.drop(spans_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document piece to a 2048-token sequence. An empty text yields only the end-of-text token."""
    return queries.packing_plan(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def export(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write each stage's documents, then the tokenized ``sequences``, and return the outputs by name.

    Each output is a subdirectory of ``out_dir``. Completed outputs are reused, so an interrupted export resumes
    after its last completed stage, and different input data needs a different ``out_dir``. A partially written
    directory raises an error and is never deleted. A missing surrogate secret also raises an error, since
    anyone could otherwise run a dictionary attack on the replaced values.
    """
    if not spark.conf.get(queries.SURROGATE_SECRET_CONF, None):
        raise ValueError(
            f"Set {queries.SURROGATE_SECRET_CONF} before exporting a corpus"
        )
    stages = [
        *STAGES[:-1],
        ("sequences", lambda spark, docs, data_dir: queries.training_sequences(docs)),
    ]
    docs, results = read_table(spark, data_dir, "documents"), {}
    for name, stage in stages:
        stage_dir = f"{out_dir}/{name}"
        if not SharedPath(spark, stage_dir).exists():
            stage(spark, docs, data_dir).write.parquet(stage_dir)
        elif not SharedPath(spark, f"{stage_dir}/_SUCCESS").exists():
            raise FileExistsError(
                f"{stage_dir} was not written to its end; remove it to resume"
            )
        docs = results[name] = spark.read.parquet(stage_dir)
    return results


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the result of each stage; finished ones are reused",
    )
    args = parser.parse_args(argv)
    for name, df in export(
        build_session("corpus-pipeline"), args.data, args.out
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
