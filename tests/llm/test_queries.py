"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import hashlib
import os
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest
import tiktoken

import corpus_pipeline
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, random_text, with_edge_case_rows
from tiercast.llm import queries
from tiercast.llm.bpe import Vocabulary
from tiercast.llm.queries_sql import URL_VERDICTS_SQL
from tiercast.runtime import materialize
from tiercast.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return (
        pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id").sort_index()
    )


def collect_by_doc_id(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data(spark, folder, docs):
    result = collect_by_doc_id(queries.personal_data(spark, folder))
    base_spans = docs.text.map(brute_force.find_base_spans)
    serialized = base_spans.map(
        lambda spans: ",".join(":".join(map(str, span)) for span in spans)
    )
    assert result.base_sha256.tolist() == serialized.map(sha256).tolist()
    assert result.n_ip.tolist() == [
        sum(kind == "ip" for kind, *_ in spans) for spans in base_spans
    ]
    has_secret = docs.text.str.contains('token = "', case=False)
    assert (result.spans != serialized).tolist() == has_secret.tolist()


def test_source_mix(spark, folder, docs):
    result = collect_by_doc_id(queries.source_mix(spark, folder)).join(docs.source)
    sources = result.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    per_weight = sources.target / np.resize([5, 2, 1], len(sources))
    is_capped = sources.target == 2 * result.groupby("source")["size"].sum()
    assert list(per_weight[~is_capped]) == pytest.approx(
        [per_weight.max()] * (~is_capped).sum()
    )
    assert len(result) == len(docs) and (result.taken <= 2 * result["size"]).all()


def test_token_round_trip(spark, folder, docs):
    result = collect_by_doc_id(queries.token_round_trip(spark, folder))
    assert result.decoded_sha256.tolist() == docs.text.map(sha256).tolist()
    vocab = Vocabulary.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )
    options = {
        "pat_str": vocab.pattern,
        "mergeable_ranks": vocab.ranks,
        "special_tokens": {},
    }
    ids = docs.text.map(tiktoken.Encoding("plain", **options).encode_ordinary)
    assert result.n_tokens.tolist() == ids.map(len).tolist()
    assert list(result.ids_sha256) == [
        hashlib.sha256(np.array(x, "<u4")).hexdigest() for x in ids
    ]


def test_deduplicated_lines(spark, folder, docs):
    result = collect_by_doc_id(queries.deduplicated_lines(spark, folder))
    assert result.text.tolist() == brute_force.remove_repeated_runs(
        docs.text.tolist(), 1, 50
    )


def test_document_shards(spark, folder, docs):
    result = collect_by_doc_id(queries.document_shards(spark, folder))
    assert sorted(result.slot * 24 + result.shard) == list(range(len(docs)))
    assert result["size"].tolist() == [len(text.encode()) + 8 for text in docs.text]
    assert result.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in docs.text
    ]


def test_embedding_neighbours(spark, folder):
    embeddings = np.stack(
        pd.read_parquet(f"{folder}/embeddings.parquet").sort_values("vec_id").embedding
    )
    similarities = embeddings @ embeddings.T - 9 * np.eye(len(embeddings))
    expected = {
        (q, v)
        for q in range(0, len(embeddings), 20)
        for v in np.argsort(-similarities[q])[:20]
    }
    actual = (
        queries.embedding_neighbours(spark, folder)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_toxicity_scores_on_held_out_labels(spark, data_root):
    folder = data_root / "sf0.1"
    labels = pd.read_parquet(folder / "labels.parquet").set_index("doc_id")
    held_out_df = queries.toxicity_scores(spark, str(folder)).where("held_out")
    result = collect_by_doc_id(held_out_df).join(labels, how="inner")
    assert set(result.index) == {
        k for k in labels.index if zlib.crc32(b"%d" % k) % 3 == 1
    }
    true_positives = (result.predicted * result.toxic).sum()
    assert (
        true_positives >= 0.9 * result.toxic.sum()
        and true_positives >= 0.95 * result.predicted.sum()
    )


def test_url_verdicts(spark, folder):
    assert_matches_sql(queries.url_verdicts(spark, folder), folder, URL_VERDICTS_SQL)


def test_near_duplicate_groups(spark, folder, docs):
    result = collect_by_doc_id(queries.near_duplicate_groups(spark, folder))
    roots = brute_force.find_near_duplicate_roots(docs.text.tolist(), 2)
    assert result.component_id.tolist() == docs.index[roots].tolist()


def test_embedding_codes(spark, folder, tmp_path):
    pdf = pd.read_parquet(f"{folder}/embeddings.parquet").sort_values("vec_id")
    pdf["label"] = pdf.label.astype("Int32").mask(pdf.vec_id % 3 == 0)
    pdf.to_parquet(tmp_path / "embeddings.parquet", index=False)
    pdf["code"], pdf["error"], codebooks = brute_force.product_quantize(
        pdf.embedding, 8, 16, 6
    )
    expected = zip(
        pdf.vec_id,
        pdf.code.map(bytes.hex),
        pdf.error,
        pdf.groupby("label", dropna=False).error.transform("sum"),
        [sha256(",".join(map(str, codebooks.ravel())))] * len(pdf),
    )
    assert sorted(queries.embedding_codes(spark, str(tmp_path)).collect()) == list(
        expected
    )


def test_shingle_join_groups(spark, folder, docs):
    result = collect_by_doc_id(queries.shingle_join_groups(spark, folder))
    roots = brute_force.find_near_duplicate_roots(docs.text.tolist(), 5)
    assert result.component_id.tolist() == docs.index[roots].tolist()
    assert result.n_shingles.tolist() == [
        len(brute_force.shingle_set(t, 5)) for t in docs.text
    ]


def write_labels(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_pipeline_stage_transforms_its_input(spark, tmp_path):
    # Nonsense words stand in for toxic language.
    texts = [random_text(k, 60) + " grumph snarg" * (k % 5 == 0) for k in range(200)]
    texts += [
        f"own line\n{texts[1]}",
        texts[2],
        texts[3] + " and more",
        random_text(999, 50_000),
    ]
    rows = [
        (i, text, "web" if i else None, -1) for i, text in with_edge_case_rows(texts)
    ]
    write_labels(
        spark,
        tmp_path,
        [(k, int(k % 5 == 0)) for k in range(200)] + [(None, 1), (1, None)],
    )

    docs_df = create_documents_df(spark, rows, ", source string, n_chars long")
    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "test")
        assert docs_df.columns == columns or name == "byte_bpe"
        outputs[name] = docs_df.collect()
    ids = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in outputs.items()
    }

    assert {row[0] for row in rows} - ids["toxicity"] == set(range(0, 200, 5))
    assert ids["toxicity"] - ids["line_dedup"] == {201}
    deduplicated = [
        (row.text, row.n_chars) for row in outputs["line_dedup"] if row.doc_id == 200
    ]
    assert deduplicated == [("own line", 8)]
    assert ids["line_dedup"] - ids["near_dedup"] == {202}
    assert {1, 2} == set(
        Counter((row.doc_id, row.text) for row in outputs["mixing"]).values()
    )
    encoded = Counter((row.doc_id, row.decoded_sha256) for row in outputs["byte_bpe"])
    assert encoded == Counter(
        (row.doc_id, sha256(row.text)) for row in outputs["mixing"]
    )


def test_tokenization_preserves_shuffled_document_order(spark, folder, monkeypatch):
    # A low frequent_words limit forces nearly every document through the rare-word join.
    monkeypatch.setattr(
        queries.bpe, "encode", partial(queries.bpe.encode, frequent_words=100)
    )
    mixed_df = corpus_pipeline.resample_sources(
        spark, read_table(spark, folder, "documents"), folder
    )
    mixed_df = materialize(mixed_df, "mix")
    tokens = (
        corpus_pipeline.encode_tokens(spark, mixed_df, folder).toArrow().to_pandas()
    )
    assert list(tokens.doc_id) == [
        row.doc_id for row in mixed_df.select("doc_id").collect()
    ]
    assert list(tokens.position) == list(tokens.groupby("shard").cumcount())
    assert (
        tokens.doc_id.duplicated().sum() > 400 and (tokens.doc_id.diff() == 0).sum() < 5
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    create_documents_df(spark, [], ", source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
