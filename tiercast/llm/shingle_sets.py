"""A compact representation of a corpus's shingle sets that preserves all intersection sizes.

Shingles that occur in exactly the same texts are merged into one shingle group (``phrase``),
weighted by its shingle count. A shared passage is then a single element regardless of its length,
and a shingle unique to one text only counts towards the size of that text's set.

Groups are computed in one shuffle of ten bytes per shingle. Each task first reduces a chunk of
texts to its distinct shingles, each with the id of its posting list (``circle``): the texts in the
chunk that contain it. Even a shingle found in a third of the corpus thus emits only one entry per
chunk. After the shuffle, a shingle's posting list ids determine its group. Shingles and groups are
identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.llm.columns import text_or_empty
from tiercast.llm.pretokens import chunk_texts
from tiercast.llm.word_arrays import (
    expand_ranges,
    group_starts,
    splitmix64,
    split_words,
)
from tiercast.runtime import Materializer, get_task_count

# Bytes of text that a task shingles at a time, and approximate bytes of text per hash bucket.
CHUNK_BYTES = 2**21
BUCKET_BYTES = 2**23
# Bits reserved for each input partition's posting list ids. Odd ids mark lists with multiple texts.
POSTING_LIST_ID_BITS = 36
# A packed shingle entry: its hash and its posting list id, as an offset from the row's ``base``.
ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("circle", "<u2")])


def build_shingle_sets(
    documents: DataFrame, width: int, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Build the sets of ``width``-word shingles and the shingle groups they share.

    The first DataFrame has each row's ``doc_id`` and its set's ``size``, ``digest`` and posting
    list ids (``circles``). The second has the ``weight`` of each shingle group (``phrase``) per
    posting list (``circle``).
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(get_task_count(texts.sparkSession), n_bytes // BUCKET_BYTES)
    set_ddl = f"doc_id {dict(texts.dtypes)['doc_id']}, size long, digest binary, circles array<long>"
    map_schema = StructType.fromDDL(
        f"{set_ddl}, bucket long, base long, entries binary"
    )
    reduce_schema = StructType.fromDDL(
        f"{set_ddl}, circle long, phrase long, weight long"
    )
    map_arrow_schema = to_arrow_schema(map_schema)
    reduce_arrow_schema = to_arrow_schema(reduce_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _build_sets_and_buckets(batches, width, n_buckets):
            yield from _align_to_schema(table, map_arrow_schema).to_batches()

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        is_set_row = bucket["size"].is_valid()
        tables = bucket.filter(is_set_row), _count_shared_shingles(
            bucket.filter(pc.invert(is_set_row))
        )
        return pa.concat_tables(
            [_align_to_schema(table, reduce_arrow_schema) for table in tables]
        )

    # Sorting ensures a retried task assigns the same posting list ids. The set rows are shuffled
    # along with the packed entries so that both come from the same pass.
    mapped = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        map_partition, map_schema
    )
    buckets = mapped.repartition(n_buckets, "bucket").groupBy("bucket")
    reduced = materializer(buckets.applyInArrow(reduce_bucket, reduce_schema))
    return (
        reduced.where("size IS NOT NULL").select("doc_id", "size", "digest", "circles"),
        reduced.where("size IS NULL").select("circle", "phrase", "weight"),
    )


def _build_sets_and_buckets(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.Table]:
    base = TaskContext.get().partitionId() << POSTING_LIST_ID_BITS
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in chunk_texts(batch["text"], CHUNK_BYTES):
            hashes, shingle_idx, text_idx = _distinct_shingles(texts, width)
            list_ids, is_representative = _group_by_posting_list(shingle_idx, text_idx)
            set_columns = _build_set_columns(
                len(texts),
                text_idx,
                hashes[shingle_idx],
                base + list_ids[shingle_idx],
                is_representative,
            )
            set_buckets = splitmix64(base + np.arange(len(texts))) % n_buckets
            yield pa.table(
                {"doc_id": doc_ids[: len(texts)], "bucket": set_buckets, **set_columns}
            )
            for page in range(list_ids.max(initial=-1) // 2**16 + 1):
                in_page = list_ids // 2**16 == page
                yield _bucket_hashes(
                    hashes[in_page], list_ids[in_page], base + page * 2**16, n_buckets
                )
            doc_ids = doc_ids[len(texts) :]
            base = base + (int(list_ids.max(initial=0)) | 1) + 1


def _distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes and (shingle index, text index) pairs, both sorted."""
    word_ids, word_counts, vocabulary = split_words(pc.ascii_lower(texts))
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    # Zero-pad each text so that one shorter than ``width`` still produces a single shingle.
    text_offsets = (word_counts + width).cumsum() - word_counts - width
    padded = np.zeros(len(word_ids) + width * (len(texts) + 1), np.uint64)
    padded[expand_ranges(text_offsets, word_counts)[1]] = word_hashes[word_ids]
    hashes = padded[:-width]
    for k in range(1, width):
        hashes = splitmix64(hashes) ^ padded[k : k - width]

    text_idx, starts = expand_ranges(
        text_offsets, np.maximum(word_counts - width + 1, word_counts > 0)
    )
    distinct_hashes, shingle_idx = np.unique(hashes[starts], return_inverse=True)
    pairs = np.sort(shingle_idx * len(texts) + text_idx)
    return distinct_hashes, *np.divmod(pairs[group_starts(pairs)], len(texts))


def _group_by_posting_list(
    shingle_idx: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's posting list id and a mask over the (shingle, text) pairs.

    The mask selects one representative shingle per posting list, whose pairs enumerate its texts.
    """
    starts = np.flatnonzero(group_starts(shingle_idx))
    signatures = pa.array(
        np.add.reduceat(splitmix64(text_idx), starts)
    ).dictionary_encode()
    signature_idx = signatures.indices.to_numpy().astype(np.int64)
    representatives = np.zeros(len(signatures.dictionary), np.int64)
    representatives[signature_idx] = np.arange(len(signature_idx))
    has_multiple_texts = np.diff(starts, append=len(text_idx)) > 1
    return (
        2 * signature_idx + has_multiple_texts,
        representatives[signature_idx[shingle_idx]] == shingle_idx,
    )


def _build_set_columns(
    n_texts: int,
    text_idx: np.ndarray,
    hashes: np.ndarray,
    list_ids: np.ndarray,
    is_representative: np.ndarray,
) -> dict[str, object]:
    hash_sums = np.zeros((2, n_texts), np.uint64)
    for total, values in zip(hash_sums, (hashes, splitmix64(hashes))):
        np.add.at(total, text_idx, values)
    members = text_idx[is_representative]
    offsets = np.append(0, np.bincount(members, minlength=n_texts).cumsum()).astype(
        np.int32
    )
    return {
        "size": np.bincount(text_idx, minlength=n_texts),
        "digest": [pair.tobytes() for pair in hash_sums.T],
        "circles": pa.ListArray.from_arrays(
            offsets, list_ids[is_representative][np.argsort(members)]
        ),
    }


def _bucket_hashes(
    hashes: np.ndarray, list_ids: np.ndarray, base: int, n_buckets: int
) -> pa.Table:
    """Split sorted hashes into equal-width buckets, returning one row per non-empty bucket."""
    entries = np.empty(len(hashes), ENTRY_DTYPE)
    entries["hash"], entries["circle"] = hashes, list_ids % 2**16
    buckets = (hashes >> 32) * n_buckets >> 32
    starts = np.flatnonzero(group_starts(buckets))
    offsets = (np.append(starts, len(entries)) * ENTRY_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    bases = np.full(len(starts), base)
    return pa.table({"bucket": buckets[starts], "base": bases, "entries": packed})


def _count_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Count a bucket's shared shingles by posting list and shingle group."""
    entries = np.frombuffer(b"".join(bucket["entries"].to_numpy()), ENTRY_DTYPE)
    lengths = pc.binary_length(bucket["entries"]).to_numpy() // ENTRY_DTYPE.itemsize
    order = np.argsort(entries["hash"])
    list_ids = (np.repeat(bucket["base"].to_numpy(), lengths) + entries["circle"])[
        order
    ]
    starts = np.flatnonzero(group_starts(entries["hash"][order]))
    n_lists = np.diff(starts, append=len(order))

    group_ids = np.repeat(
        np.add.reduceat(splitmix64(list_ids), starts).view(np.int64), n_lists
    )
    is_shared = np.repeat(n_lists > 1, n_lists) | (list_ids % 2 == 1)
    shared = pa.table({"circle": list_ids[is_shared], "phrase": group_ids[is_shared]})
    grouped = shared.group_by(["circle", "phrase"], use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "weight"}
    )


def _align_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """Cast the table to ``schema``, filling missing columns with nulls."""
    existing = dict(zip(table.column_names, table.columns))
    columns = [
        existing.get(f.name, pa.nulls(len(table), f.type)).cast(f.type) for f in schema
    ]
    return pa.table(columns, schema=schema)
