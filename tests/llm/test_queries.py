"""Test the text jobs on the sample tables against reference SQL, brute force or held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from itertools import compress
from statistics import mean

import pytest

from duelrank.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql
from tests.folders import read_parquet_rows
from tests.llm import brute_force
from tests.llm.samples import to_multiset
from tests.llm.test_tokens import library_of


def read_column_by_key(
    data_dir: str, table: str, value_col: str, key_col: str = "doc_id"
) -> dict:
    return dict(read_parquet_rows(f"{data_dir}/{table}.parquet", key_col, value_col))


def held_out(rows: list, fold: int, num_folds: int) -> list:
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.embedding_neighbours, queries_sql.EMBEDDING_NEIGHBOURS),
    ],
    ids=["overlap", "neighbours"],
)
def test_job_matches_reference_sql(spark, medium_data, job, statement):
    assert_same_rows(job(spark, medium_data), run_sql(statement, medium_data))


def test_held_out_loss_is_close_to_training_loss(spark, medium_data):
    rows = queries.context_tree_scores(spark, medium_data).collect()
    train_loss = mean(row.bits_per_byte for row in rows if not row.held_out)
    assert (
        train_loss
        < mean(row.bits_per_byte for row in held_out(rows, 1, 5))
        < 1.1 * train_loss
        < 3
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)


def test_detects_held_out_toxic_documents(spark, medium_data):
    labels = read_column_by_key(medium_data, "labels", "toxic")
    rows = held_out(queries.toxicity_scores(spark, medium_data).collect(), 0, 5)
    confusion_matrix = Counter((labels.get(row.doc_id), row.predicted) for row in rows)
    assert confusion_matrix[1, 1] >= 3 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_identifies_languages_of_held_out_documents(spark, medium_data):
    languages = read_column_by_key(medium_data, "documents", "lang")
    rows = held_out(queries.document_languages(spark, medium_data).collect(), 2, 4)
    assert mean(row.lang_pred == languages[row.doc_id] for row in rows) >= 0.97


def test_token_counts(spark, small_data):
    texts = read_column_by_key(small_data, "documents", "text")
    encode = library_of("word_bpe_49k.json")
    counts = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    assert to_multiset(queries.token_counts(spark, small_data)) == Counter(
        (doc_id, len(texts[doc_id].encode()), n, n > 2048)
        for doc_id, n in counts.items()
    )


def test_source_mix_upsamples_word_count_by_50_percent(spark, medium_data):
    rows = queries.source_mix(spark, medium_data).collect()
    assert mean(row.taken for row in rows) == pytest.approx(
        1.5 * mean(r.size for r in rows), 0.02
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_repeated_passages(spark, small_data):
    docs = list(read_column_by_key(small_data, "documents", "text").items())
    expected = Counter()
    for (doc_id, text), duplicate_mask in zip(
        docs, brute_force.duplicate_byte_masks(docs, 50), strict=True
    ):
        retained_bytes = bytes(
            compress(
                text.encode(), (not is_duplicate for is_duplicate in duplicate_mask)
            )
        )
        expected[
            doc_id, sum(duplicate_mask), hashlib.sha256(retained_bytes).hexdigest()
        ] += 1
    result_df = queries.repeated_passages(spark, small_data)
    assert to_multiset(result_df, "doc_id", "n_removed", "kept_sha256") == expected


def test_near_duplicates(spark, small_data):
    doc_ids, texts = zip(
        *sorted(read_column_by_key(small_data, "documents", "text").items()),
        strict=True,
    )
    fingerprints = [brute_force.fingerprint(text) for text in texts]
    assert to_multiset(queries.near_duplicates(spark, small_data)) == Counter(
        (doc_ids[i], f"{fingerprints[i]:016x}", doc_ids[root])
        for i, root in enumerate(brute_force.connected_components(fingerprints, 3))
    )


def test_archived_pages(spark, small_data, out):
    pages = read_column_by_key(small_data, "pages", "html", "page_id")
    result_df = queries.archived_pages(spark, small_data, out)
    assert to_multiset(result_df, "page_id", "payload_bytes") == Counter(
        (page_id, len(html.encode())) for page_id, html in pages.items()
    )
