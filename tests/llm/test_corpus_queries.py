"""End-to-end tests of the corpus queries and pipeline on full tables."""

import hashlib

import duckdb
import pyarrow as pa
import pytest
from plazaflow.llm import queries
from plazaflow.llm.corpus import Corpus
from plazaflow.sources.scratch import materialize
from tests.helpers import assert_same_table, read_table, to_sorted_tuples
from tests.llm.test_tokenizing import PIECES, WORDS, reference_token_ids, round_trip
from tests.llm.texts import documents


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.quality_verdicts])
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(conn.sql(queries.load_sql_statement(query.__name__)))
    assert_same_table(query(spark, sample_dir), expected)


def test_token_digests_counts_and_index_match_reference_tokenizers(spark, sample_dir):
    digests, counts, index, offset = [], [], [], 0
    for doc_id, text in sorted(
        (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
    ):
        (token_ids, decoded), piece_count = round_trip(WORDS, text), len(
            reference_token_ids(PIECES, text)
        )
        hashes = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), decoded)
        )
        digests.append((doc_id, len(token_ids), *hashes))
        counts.append((doc_id, len(text.encode()), piece_count, piece_count > 4_096))
        index.append((doc_id, offset, len(token_ids) + 1))
        offset += len(token_ids) + 1
    assert to_sorted_tuples(
        queries.byte_pair_digests(spark, sample_dir)
    ) == to_sorted_tuples(digests)
    assert to_sorted_tuples(
        queries.document_token_counts(spark, sample_dir)
    ) == to_sorted_tuples(counts)
    assert to_sorted_tuples(
        queries.stored_token_index(spark, sample_dir).drop("ids_crc32")
    ) == to_sorted_tuples(index)


def test_benchmark_leaks_reports_all_quoted_items(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_table(sample_dir, "documents")
    }
    items = {
        row["item_id"]: row["text"].lower()
        for row in read_table(sample_dir, "benchmark")
    }
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert expected and to_sorted_tuples(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
    ) == to_sorted_tuples(expected)


def test_toxicity_classifier_beats_majority_baseline_on_held_out_documents(
    spark, sample_dir
):
    scored = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scored.join(Corpus(spark, sample_dir).labels(), "doc_id").collect()
    assert (
        sum(row.predicted != row.toxic for row in rows)
        <= sum(row.toxic for row in rows) / 2
    )
