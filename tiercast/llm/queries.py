"""Predefined corpus queries over a directory of tables, each with its production settings."""

import hashlib
import os
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    avg,
    col,
    crc32,
    expr,
    isnotnull,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    to_json,
)

from tiercast.llm import bpe
from tiercast.llm.bottom_k import Similarity
from tiercast.llm.columns import text_or_empty
from tiercast.llm.jaccard_join import jaccard_components
from tiercast.llm.line_dedup import dedup_lines
from tiercast.llm.mixing import MixSettings, plan_mix
from tiercast.llm.near_dedup import label_near_duplicates
from tiercast.llm.neighbours import SearchSettings, nearest_neighbours
from tiercast.llm.pii.detect import find_personal_data, train_span_classifiers
from tiercast.llm.pii.kinds import BASE_KINDS
from tiercast.llm.sharding import assign_shards
from tiercast.llm.toxicity import (
    ToxicityModel,
    sample_positives,
    score_toxicity,
    train_toxicity,
)
from tiercast.llm.url_filter import classify_urls
from tiercast.llm.vector_codes import QuantizationSettings, compress_vectors
from tiercast.operators.salting import join_dimensions
from tiercast.sources.tables import read_table, read_tables

SOURCE_MIX = MixSettings(
    weights=lambda sources: list(islice(cycle((5, 2, 1)), len(sources))),
    scale=1.5,
    max_epochs=2,
)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
N_SHARDS = 24
EMBEDDING_CODES = QuantizationSettings(
    n_parts=8, n_entries=16, iterations=6, scale=4096
)
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""
    documents = read_table(spark, data_dir, "documents")
    with_spans = find_personal_data(documents, train_span_classifiers(documents))

    def format_spans(spans: str) -> Column:
        return expr(
            f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    counts = [
        expr(
            f"bigint(size(filter(spans, s -> s.kind = '{kind.name}'))) AS n_{kind.name}"
        )
        for kind in BASE_KINDS
    ]
    base_digest = sha2(format_spans("filter(spans, s -> NOT s.learned)"), 256).alias(
        "base_sha256"
    )
    return with_spans.select(
        "doc_id", *counts, base_digest, format_spans("spans").alias("spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target in a 150% corpus mix."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("copies")).alias("taken"),
        array_join("copies.shard", ",").alias("shards"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without later duplicates of line runs, plus the removed line ranges."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "text",
        "aggregate(removed, 0L, (n, run) -> n + run.end - run.start) AS n_removed_lines",
        "array_join(transform(removed, run -> concat_ws(':', run.start, run.end)), ',') AS removed",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a 24-shard shuffle, with its stored size and checksum."""
    # Drop the text first to keep it out of the shuffle that numbers the rows.
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(metadata, N_SHARDS).select(
        *metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 of all embeddings by inner product, for each ID divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, SearchSettings(k=20)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    return score_toxicity(documents, fit_toxicity_model(documents, labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a word-bigram similarity threshold of 0.8."""
    documents = read_table(spark, data_dir, "documents")
    labelled = label_near_duplicates(
        documents, Similarity(shingle_words=2, threshold=0.8)
    )
    return labelled.select("doc_id", "n_shingles", "component_id", "kept")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's eight-part code, quantization error and its label's total error."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    encoded, codebooks, _ = compress_vectors(vectors, EMBEDDING_CODES)
    # Serialise the label as JSON to make the join key null-safe.
    encoded = encoded.withColumn("label", to_json(array("label")))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_dimensions(encoded, {"label": label_errors}, "inner").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def shingle_join_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by an exact Jaccard join on five-word shingles, with a threshold of 0.8."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the two thirds of the IDs that are not held out.

    Documents labelled toxic are the positive examples. Other labels are used only to estimate the
    class prior, and null labels are treated as unlabelled.
    """
    train_labels = labels.filter(~_is_held_out() & isnotnull("doc_id")).select(
        "doc_id", "toxic"
    )
    prior = train_labels.distinct().agg(avg("toxic")).first()[0] or 0.0
    train_docs = documents.filter(~_is_held_out()).select("doc_id", "text")
    return train_toxicity(
        sample_positives(train_docs, train_labels.filter("toxic = 1")),
        train_docs,
        prior,
    )


def encode_with_digests(
    documents: DataFrame, tokenizer_dir: str | None = None, keep_order: bool = False
) -> DataFrame:
    """Return each row's ``token_ids``, token count and digests for verifying the round trip.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.Vocabulary.from_file(os.path.join(vocab_dir, VOCABULARY_FILE))

    def digest(id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    encoded = bpe.encode(documents, vocabulary, keep_order=keep_order)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(digest, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *encoded.drop("doc_id").columns,
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")
