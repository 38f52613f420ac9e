"""Score document quality with a small set of weighted rules over text statistics.

The rules (see ``rule_ensemble``) are fitted on a labelled sample of bounded size. Scoring computes statistics over
each full text within its partition and applies the rules as a Spark expression, so it needs no shuffle or broadcast.
The score depends only on the text.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.llm.corpus import select_texts, flatten_row_structs
from cardsieve.llm.rule_ensemble import RuleEnsemble, RuleSettings, fit_rules
from cardsieve.llm.text_statistics import STATISTICS, compute_text_statistics

THRESHOLD = 0.3
MAX_SAMPLE_DOCUMENTS = 20_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: RuleSettings = RuleSettings(),
    sample_documents: int = MAX_SAMPLE_DOCUMENTS,
) -> RuleEnsemble:
    """Fit a rule ensemble to the documents in ``labels``, which has ``doc_id`` and ``quality`` (1 good, 0 bad).

    Training uses at most ``sample_documents`` full texts, sampled by a hash of their id. The result does not
    depend on how the input is partitioned.

    Null ids and labels other than 0 or 1, including null, are ignored. Identical texts are deduplicated and count as
    bad if any of their labels is bad. Unless both classes are present, the model has no rules and scores every text
    with the smoothed fraction of good examples (0.5 if there are no examples). Other columns are ignored.
    """
    doc_labels = (
        labels.filter("int(quality) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_exprs(good="min(int(quality))"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_documents
    )
    sample = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    features = sample.select(
        "good",
        *named_exprs(digest="xxhash64(text)"),
        compute_text_statistics(docs.sparkSession).alias("of"),
    )
    deduplicated = (
        features.select("good", "digest", "of.*")
        .groupBy("digest", *STATISTICS)
        .agg(*named_exprs(good="min(good)"))
    )
    examples = deduplicated.orderBy("digest").limit(sample_documents).toArrow()
    return fit_rules(
        {name: examples[name].to_numpy() for name in STATISTICS},
        examples["good"].to_numpy(),
        settings,
    )


def with_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that ``text`` is good, and ``objections``, the rules that count against it.

    A null text is scored as empty, with all statistics 0, and long texts are not truncated. Rows are scored
    independently, so null ids, duplicate rows and empty tables need no special handling, and identical texts get
    the same score. Existing columns with the same names are overwritten.
    """
    statistics = F.col("statistics")
    new_columns = F.struct(
        model.probability(statistics).alias("score"),
        model.objections(statistics).alias("objections"),
    )
    return flatten_row_structs(
        _compute_statistics(docs).select("row", new_columns.alias("added"))
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``with_quality`` score is at least ``threshold``, leaving their columns unchanged."""
    return (
        _compute_statistics(docs)
        .filter(model.probability(F.col("statistics")) >= threshold)
        .select("row.*")
    )


def build_rule_table(spark: SparkSession, model: RuleEnsemble) -> DataFrame:
    """Return each ``rule`` with its ``weight`` and ``support`` for inspection, most important first."""
    rows = [
        {"rule": str(rule), "weight": rule.weight, "support": rule.support}
        for rule in model.rules
    ]
    schema = pa.schema(
        {"rule": pa.string(), "weight": pa.float64(), "support": pa.float64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _compute_statistics(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"),
        compute_text_statistics(docs.sparkSession).alias("statistics"),
    )
