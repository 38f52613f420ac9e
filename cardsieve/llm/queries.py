"""Corpus operators with their production settings, exposed as functions of a session and a data directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Tokenizer
files are loaded from ``$TOKENIZER_DIR``.
"""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import quality, toxicity
from cardsieve.llm.corpus import doc_id_bucket, read_table
from cardsieve.llm.decontamination import build_contamination_report
from cardsieve.llm.language_model import (
    encode_corpus,
    score_documents,
    train_language_model,
)
from cardsieve.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from cardsieve.llm.pii import replace_personal_data
from cardsieve.llm.simhash import find_near_duplicate_groups
from cardsieve.llm.token_alignment import align_tokens, count_links
from cardsieve.llm.token_files import read_token_files, write_token_files
from cardsieve.llm.tokenizer_pairs import TokenizerPair
from cardsieve.llm.tokenizing import SharedTokenizer
from cardsieve.llm.toxicity_model import ToxicityModel
from cardsieve.llm.vector_codes import (
    compress_vectors,
    train_codebooks,
    with_group_error,
)
from cardsieve.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
PIECE_TOKENIZER = "piece_bpe_32k.model"

SURROGATE_SECRET_CONF = "spark.cardsieve.surrogateSecret"
_PUBLIC_SURROGATE_KEY = "public key for trials"

_logger = logging.getLogger(__name__)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the surrogates' spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs, get_surrogate_key(spark), spans="spans"
    ).withColumn("n_replaced", F.size("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_file_checksums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's location, size and checksum."""
    token_dir = out_dir or new_scratch_path(spark, "tokens")
    tokenizer = SharedTokenizer.load(spark, BYTE_TOKENIZER)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        tokenizer,
        TOKEN_FILE_END_ID,
    )
    return _with_checksum(read_token_files(spark, token_dir, packed=True))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a quarter of the ids are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.with_toxicity(
        docs, toxicity_model(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under the attention model and a unigram baseline, holding out a fifth."""
    tokenizer = SharedTokenizer.load(spark, BYTE_TOKENIZER, special_as_text=True)
    corpus = encode_corpus(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        held_out=doc_id_bucket(5) == 1,
    )
    return score_documents(corpus, train_language_model(corpus))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for a fifth of the ids are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = doc_id_bucket(5) == 0
    model = quality.train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return quality.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how two tokenizers split each document, and how frequent its aligned token pairs are in the corpus."""
    tokenizer_pair = TokenizerPair.load(spark, BYTE_TOKENIZER, PIECE_TOKENIZER)
    aligned = align_tokens(read_table(spark, data_dir, "documents"), tokenizer_pair)
    hashed = aligned.withColumn(
        "groups_sha256", F.expr("if(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")
    link_counts = count_links(hashed, tokenizer_pair).documents()
    return link_counts.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's code and quantization error, its label's total error, and a codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(vectors)
    quantized = with_group_error(
        compress_vectors(vectors, codebooks).drop("embedding"),
        F.col("label"),
        "label_error",
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    code = F.lower(F.hex("code")).alias("code")
    return quantized.select(
        "vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, excluding the held-out labels."""
    return toxicity.train_toxicity_model(docs, labels.filter(~_is_label_held_out()))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return one row per piece, with its checksum and its position in a sequence."""
    return pack_pieces(_with_checksum(_tokenize_into_pieces(docs)))


def training_sequences(docs: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its token ids."""
    return assemble_sequences(pack_pieces(_tokenize_into_pieces(docs)))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate secret. If it is unset, log a warning and fall back to a public default."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not key:
        _logger.warning(
            "%s is not set, so anyone can test guesses at the replaced values",
            SURROGATE_SECRET_CONF,
        )
    return key or _PUBLIC_SURROGATE_KEY


def _is_label_held_out() -> Column:
    return doc_id_bucket(4) == 2


def _tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    return split_into_pieces(
        docs, SharedTokenizer.load(docs.sparkSession, WORD_TOKENIZER), PACKING_END_ID
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
