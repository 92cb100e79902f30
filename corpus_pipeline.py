"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. Null text is
treated as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tiercast.llm.columns import restore_columns, stash_columns
from tiercast.llm.line_dedup import dedup_lines
from tiercast.llm.mixing import mix_sources
from tiercast.llm.near_dedup import drop_near_duplicates
from tiercast.llm.queries import (
    SOURCE_MIX,
    TOXICITY_THRESHOLD,
    encode_with_digests,
    fit_toxicity_model,
)
from tiercast.llm.toxicity import drop_toxic
from tiercast.runtime import materialize, override_session_settings, step_materializer
from tiercast.sources.tables import read_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**23


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless it is already configured.

    Workers retain the memory allocated for their largest batch through all later stages. Stages are
    evaluated lazily, so the setting stays in effect after a stage returns; ``run`` restores it.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and the labels table, then drop documents flagged as toxic.

    The full text is scored in windows. Null labels are ignored. Duplicate rows are kept or dropped
    together, and texts with no words get the minimum score.
    """
    limit_arrow_batch_size(spark)
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents left with no words as a result.

    Each run is kept in the document with the lowest ID (nulls last). Rows with the same ID and text
    count as one document and are all retained, as are texts that were already null or empty.
    """
    deduped_df = dedup_lines(
        stash_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    filtered_df = deduped_df.filter((size("removed") == 0) | col("text").rlike(r"\S"))
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return restore_columns(filtered_df, docs, text=col("text"), **length_cols)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    The document with the lowest ID is kept (nulls last). Duplicate rows collapse to one, and a text
    with no words never matches another.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights.

    Null is treated as a separate source, duplicate rows count individually, and texts with no words
    are dropped. Each output partition contains complete, shuffled shards.
    """
    stashed_df = stash_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return restore_columns(mix_sources(stashed_df, SOURCE_MIX), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, token count, and digests of the IDs and the decoded text.

    The shuffled order from the mixing stage is preserved and recorded in ``shard`` and
    ``position``. Duplicate rows are retained, and empty text produces no tokens.
    """
    limit_arrow_batch_size(spark)
    return encode_with_digests(docs, keep_order=True)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", resample_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    arrow_conf = {
        ARROW_BATCH_SETTING: spark.conf.get(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    }
    with override_session_settings(spark, arrow_conf), step_materializer(
        spark, "corpus"
    ) as materialize_step:
        for _, stage in upstream_stages:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "tokens")
