"""Score documents for toxicity with a recurrent network trained on labelled documents.

The network (see ``toxicity_model``) is trained in a single task on a sample of bounded size. It then scores the
full text of each document within its partition, so scoring needs no shuffle. Scores depend only on the text.
"""

import pickle
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.llm.corpus import TEXT_SQL, select_texts, with_struct_fields
from cardsieve.llm.toxicity_model import NetworkSettings, ToxicityModel, fit
from cardsieve.llm.workers import Columns, apply_arrow_udf, map_partitions
from cardsieve.sources.scratch import materialize

THRESHOLD = 0.3
MAX_SAMPLE_DOCUMENTS = 8_000
MAX_SAMPLE_BYTES = 16 * 1024 * 1024

# Target fraction of the sample for each class. Clean text gets more because it is more varied than toxic text.
_SAMPLE_CLASS_FRACTIONS = {True: 0.25, False: 0.75}

# N-grams are extracted once per distinct word in a batch, so large batches save work.
_SLICE_BYTES = 8 * 1024 * 1024


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    sample_documents: int = MAX_SAMPLE_DOCUMENTS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Train the network on the documents listed in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Training uses a stratified sample of untruncated texts: at most ``sample_documents``, with a quarter of that
    quota for toxic texts, and at most ``sample_bytes`` in total. The classes are interleaved, each in text hash order,
    and a text is skipped only if it exceeds the remaining byte budget. The result is independent of partitioning.

    Null ids and null labels are ignored. Identical texts are deduplicated and count as toxic if any of their labels
    is toxic. Unless both classes are present, the model predicts the fraction of toxic examples for all texts, or
    zero if there are no examples. Other columns are ignored.
    """
    sample_df, toxic_fraction = _labelled_sample(
        docs, labels, sample_documents, sample_bytes
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if batches := list(batches):
            examples = pa.concat_batches(batches)
            yield {
                "model": [
                    pickle.dumps(
                        fit(
                            examples["text"],
                            np.asarray(examples["toxic"]),
                            toxic_fraction,
                            settings,
                        )
                    )
                ]
            }

    if model_rows := map_partitions(
        sample_df.repartition(1).sortWithinPartitions("digest"),
        train_partition,
        "model binary",
    ).collect():
        return pickle.loads(model_rows[0].model)
    return fit(pa.array([], pa.string()), np.empty(0, bool), toxic_fraction, settings)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``worst_word``, the start of its most toxic window.

    Null texts and texts without words score 0, and long texts are never truncated. Rows are scored independently,
    so null ids, duplicate rows and empty DataFrames need no special handling. Existing columns with the same names
    are overwritten.
    """
    return with_struct_fields(docs, _toxicity_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``with_toxicity`` score is below ``threshold``, without adding columns."""
    return docs.filter(_toxicity_column(docs.sparkSession, model)["score"] < threshold)


def _toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores, window_starts = broadcast_model.value.scores(batch["text"])
        return {"score": scores, "worst_word": window_starts}

    return apply_arrow_udf(
        spark,
        F.expr(f"struct({TEXT_SQL} AS text)"),
        score_batch,
        "score double, worst_word bigint",
        _SLICE_BYTES,
    )


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, documents: int, size: int
) -> tuple[DataFrame, float]:
    """Return a stratified sample (``digest``, ``text``, ``toxic``) and the toxic fraction of all labelled texts."""
    hashed_df = select_texts(docs).selectExpr(
        "*", "xxhash64(text) AS digest", "octet_length(text) AS size"
    )
    doc_labels_df = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_exprs(toxic="max(boolean(toxic))"))
    )
    labelled_df = (
        hashed_df.select("doc_id", "digest", "size")
        .distinct()
        .join(doc_labels_df, "doc_id")
    )
    examples_df = materialize(
        labelled_df.groupBy("digest").agg(
            *named_exprs(size="max(size)", toxic="max(toxic)")
        )
    )

    queues = {
        toxic: deque(
            examples_df.filter(F.col("toxic") == toxic)
            .orderBy("digest")
            .limit(int(fraction * documents))
            .collect()
        )
        for toxic, fraction in _SAMPLE_CLASS_FRACTIONS.items()
    }
    selected = {}
    used_bytes = dict.fromkeys(queues, 0)
    while any(queues.values()):
        toxic = min(
            filter(queues.get, queues),
            key=lambda label: used_bytes[label] / _SAMPLE_CLASS_FRACTIONS[label],
        )
        example = queues[toxic].popleft()
        if sum(used_bytes.values()) + example["size"] <= size:
            selected[example.digest] = toxic
            used_bytes[toxic] += example["size"]

    lookup_table = pa.table(
        {
            "digest": pa.array(selected, pa.int64()),
            "toxic": pa.array(selected.values(), pa.bool_()),
        }
    )
    matched_df = hashed_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(lookup_table)), "digest"
    )
    toxic_fraction = examples_df.selectExpr("coalesce(avg(int(toxic)), 0D)").first()[0]
    return matched_df.select("digest", "text", "toxic").distinct(), toxic_fraction
