"""Tests for the side outputs that jobs write and how reruns affect them."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from duelrank.errors import SavedStateError
from duelrank.model import Model
from duelrank.operators.increments import CurrentRatings
from duelrank.plans import (
    increments,
    publishing,
    sampling,
)
from duelrank.sources import exports
from duelrank.sources.exports import Export
from tests import folders
from tests.compare import assert_same_rows

_INITIAL_ID_MAPPINGS = [
    ("movie", 1, 1, False),
    ("user", 1, 1, False),
    ("user", 2, 2, False),
]


def _read_output_lines(path: str) -> list[str]:
    return sorted(
        line for file in Path(path).glob("part-*") for line in file.read_text().split()
    )


@pytest.mark.parametrize(
    "job", [increments.refresh_positives, increments.extend_id_mappings]
)
def test_incremental_job_is_idempotent(spark, job, odd_data, out):
    first = job(spark, odd_data, out).toArrow()
    assert_same_rows(job(spark, odd_data, out), first)


def test_merge_new_ratings_is_idempotent(spark, odd_data, out):
    first = increments.merge_new_ratings(spark, odd_data, out).drop("change").toArrow()
    second = increments.merge_new_ratings(spark, odd_data, out)
    assert_same_rows(second.filter("change = 'unchanged'").drop("change"), first)
    assert CurrentRatings(spark, out).journal.commits == 2


def test_export_writes_three_tables_with_unrounded_values(spark, odd_data, out):
    publishing.export_model(spark, odd_data, out)
    for name in ("user_factors", "movie_factors"):
        stored = folders.read(odd_data, name)
        rows = folders.read_parquet_rows(f"{out}/export/{name}")
        assert Counter(rows) == {
            (f, row[0], x): 1 for row in stored for f, x in enumerate(row[1])
        }
    biases = folders.read_parquet_rows(f"{out}/export/movie_biases")
    assert Counter(biases) == {(str(movie), bias): 1 for movie, _, bias in stored}
    factor_dtypes = [("factor_idx", "int"), ("id", "bigint"), ("value", "double")]
    assert [
        spark.read.parquet(f"{out}/export/{name}").dtypes for name in exports.SCHEMAS
    ] == [
        factor_dtypes,
        factor_dtypes,
        [("movie_id", "string"), ("value", "double")],
    ]


def test_failed_export_preserves_previous_export(spark, odd_data, out):
    previous = publishing.export_model(spark, odd_data, out).toArrow()
    model = Model.read(spark, odd_data)
    failing_df = model.movies.selectExpr(
        "movie_id", "v", "double(raise_error('stopped')) AS b"
    )
    with pytest.raises(Exception, match="stopped"):
        Export.write(Model(model.users.limit(1), failing_df), f"{out}/export")
    assert_same_rows(Export.read(spark, f"{out}/export").numbers(), previous)


def test_read_rejects_partially_overwritten_export(spark, odd_data, out, monkeypatch):
    publishing.export_model(spark, odd_data, out)
    monkeypatch.setattr(exports, "write_table", lambda df, path: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publishing.export_model(spark, odd_data, out)
    with pytest.raises(SavedStateError, match="not complete"):
        Export.read(spark, f"{out}/export")


@folders.parametrize_datasets("small", "odd")
def test_exported_documents_contain_model_ordered_by_id(spark, data, out, as_if_large):
    factors = publishing.export_factor_documents(
        spark, data, out, ids_per_document=7
    ).collect()
    biases = publishing.export_bias_documents(
        spark, data, out, ids_per_document=7
    ).collect()

    def build_factor_body(rows: list[tuple]) -> dict:
        return {str(f): {str(row[0]): row[1][f] for row in rows} for f in range(25)}

    def build_bias_body(rows: list[tuple]) -> dict:
        return {str(movie): bias for movie, _, bias in rows}

    for table, output, build_body, documents in (
        (
            "user_factors",
            "user_factors",
            build_factor_body,
            [d[1:] for d in factors if d.kind == "user"],
        ),
        (
            "movie_factors",
            "movie_factors",
            build_factor_body,
            [d[1:] for d in factors if d.kind != "user"],
        ),
        ("movie_factors", "movie_biases", build_bias_body, biases),
    ):
        stored = sorted(folders.read(data, table))
        chunks = [stored[start : start + 7] for start in range(0, len(stored), 7)]
        assert [
            (*metadata, json.loads(text)) for *metadata, text in sorted(documents)
        ] == [
            (doc_no, rows[0][0], rows[-1][0], len(rows), build_body(rows))
            for doc_no, rows in enumerate(chunks, start=1)
        ]
        assert _read_output_lines(f"{out}/{output}.json") == sorted(
            document[-1] for document in documents
        )


def test_factor_documents_round_trip(spark, small_data, tmp_path):
    exported = publishing.export_factor_documents(
        spark, small_data, ids_per_document=30
    )
    saved = [
        (d.doc_no, folders.NOON, d.body)
        for d in exported.filter("kind = 'user'").collect()
    ]
    imported = publishing.import_saved_factors(
        spark, folders.write(tmp_path, saved_factors=saved)
    )
    stored = folders.read(small_data, "user_factors")
    expected = {(user, f, value): 1 for user, v in stored for f, value in enumerate(v)}
    assert Counter(row[:3] for row in imported.collect()) == expected


def test_invalid_documents_are_quarantined_once(spark, odd_data, out):
    publishing.import_saved_factors(spark, odd_data, out)
    invalid_rows = {
        row
        for row in folders.read(odd_data, "saved_factors")
        if row[2] in folders.INVALID_JSON_BODIES
    }
    assert sorted(folders.read_parquet_rows(f"{out}/quarantine")) == sorted(
        invalid_rows
    )


def test_triples_are_split_into_training_and_quarantine_by_status(spark, odd_data, out):
    statuses = (
        sampling.screen_triples(spark, odd_data, out)
        .select("triple_id", "status")
        .collect()
    )
    for table, is_ok in (("training", True), ("quarantine", False)):
        stored = folders.read_parquet_rows(
            f"{out}/screened/table={table}", "triple_id", "status"
        )
        assert sorted(stored) == sorted(
            row for row in statuses if (row.status == "ok") == is_ok
        )
