"""Save and load trained models so they can be reused across corpora.

Each network is stored as a single NumPy archive with no executable code. A truncated archive fails to open,
and a language model's archive is written last, so an interrupted save is never loaded as a valid model.
Existing files are never overwritten: save each version to a new path.
"""

import io
import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cardsieve.llm.arrays import Ragged
from cardsieve.llm.attention import AttentionModel, AttentionSettings
from cardsieve.llm.language_model import LanguageModel
from cardsieve.llm.learning import Weights
from cardsieve.llm.rule_ensemble import RuleEnsemble
from cardsieve.llm.toxicity_model import NetworkSettings, ToxicityModel
from cardsieve.llm.vector_codes import Codebooks
from cardsieve.llm.word_counts import WordCounts
from cardsieve.sources.filesystem import SharedPath

NETWORK_FILE = "network.npz"
WORD_COUNTS_TABLE = "word_counts"


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, file_path: str
) -> None:
    """Write the model to a single new file."""
    words = Ragged.of_bytes(model.words)
    inputs = {
        "letters": words.values,
        "word_starts": words.offsets,
        "grams": model.grams.to_numpy(),
    }
    _save_npz(
        spark,
        file_path,
        asdict(model.settings),
        inputs=inputs,
        embeddings=model.embeddings,
        network=model.network,
    )


def load_toxicity_model(spark: SparkSession, file_path: str) -> ToxicityModel:
    """Load a toxicity model that reproduces the saved model's scores exactly."""
    settings, groups = _load_npz(spark, file_path)
    inputs = groups.pop("inputs")
    words = Ragged(inputs["letters"], inputs["word_starts"]).to_binary()
    return ToxicityModel(
        NetworkSettings(**settings), words, pa.array(inputs["grams"]), **groups
    )


def save_language_model(
    spark: SparkSession, model: LanguageModel, model_dir: str
) -> None:
    """Write the network to a file and the word counts, which grow with the corpus, to a Parquet table."""
    network, counts = model.network, model.word_counts
    counts.table.write.parquet(f"{model_dir}/{WORD_COUNTS_TABLE}")
    metadata = {
        "settings": asdict(network.settings),
        "counts": {
            "buckets": counts.buckets,
            "total": counts.total,
            "distinct": counts.distinct,
        },
        "documents": model.documents,
        "tokenizer_digest": model.tokenizer_digest,
    }
    subwords = {
        "embedding_row": network.embedding_row,
        "class_of": network.class_of,
        "log_share": network.log_share,
    }
    _save_npz(
        spark,
        f"{model_dir}/{NETWORK_FILE}",
        metadata,
        subwords=subwords,
        weights=network.weights,
    )


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a language model that reproduces the saved scores exactly. Word counts are read lazily from ``model_dir``."""
    metadata, groups = _load_npz(spark, f"{model_dir}/{NETWORK_FILE}")
    network = AttentionModel(
        AttentionSettings(**metadata["settings"]),
        weights=groups["weights"],
        **groups["subwords"],
    )
    counts = WordCounts(
        spark.read.parquet(f"{model_dir}/{WORD_COUNTS_TABLE}"), **metadata["counts"]
    )
    return LanguageModel(
        network, counts, metadata["documents"], metadata["tokenizer_digest"]
    )


def save_quality_model(
    spark: SparkSession, model: RuleEnsemble, file_path: str
) -> None:
    """Write the rules to a single new JSON file."""
    SharedPath(spark, file_path).create_file(model.to_json().encode())


def load_quality_model(spark: SparkSession, file_path: str) -> RuleEnsemble:
    """Load a quality model that reproduces the saved model's scores exactly."""
    return RuleEnsemble.from_json(SharedPath(spark, file_path).read_file())


def save_codebooks(spark: SparkSession, codebooks: Codebooks, file_path: str) -> None:
    """Write the codebooks to a single new file."""
    _save_npz(
        spark,
        file_path,
        {"scale": codebooks.scale},
        codebooks={"entries": codebooks.entries},
    )


def load_codebooks(spark: SparkSession, file_path: str) -> Codebooks:
    """Load codebooks that produce exactly the same codes as the saved ones."""
    metadata, groups = _load_npz(spark, file_path)
    return Codebooks(groups["codebooks"]["entries"], **metadata)


def _save_npz(
    spark: SparkSession, file_path: str, metadata: dict, **groups: Weights
) -> None:
    arrays = {
        f"{group}/{name}": values
        for group, group_arrays in groups.items()
        for name, values in group_arrays.items()
    }
    buffer = io.BytesIO()
    np.savez_compressed(buffer, facts=json.dumps(metadata), **arrays)
    SharedPath(spark, file_path).create_file(buffer.getvalue())


def _load_npz(spark: SparkSession, file_path: str) -> tuple[dict, dict[str, Weights]]:
    path = SharedPath(spark, file_path)
    if not path.exists():
        raise FileNotFoundError(
            f"{file_path} does not exist, so no model was completely saved there"
        )
    with np.load(io.BytesIO(path.read_file())) as archive:
        arrays = dict(archive)
    metadata = json.loads(arrays.pop("facts").item())
    groups = {}
    for key, values in arrays.items():
        group, name = key.split("/")
        groups.setdefault(group, {})[name] = values
    return metadata, groups
