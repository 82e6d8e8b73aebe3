"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from duelrank.errors import MissingTableError, SavedStateError
from duelrank.plans import streams
from duelrank.sources.tables import read_table, stream_table
from duelrank.streaming.ratings import LineIngest, PositiveFeed
from duelrank.streaming.training import TripleQueue
from tests import brute_force, folders
from tests.brute_force import ReferenceModel


def _make_new_ratings(*pairs: tuple[int | None, int | None]) -> list[tuple]:
    return [(*row, folders.NOON) for row in folders.make_ratings(pairs)]


def test_ingest_routes_each_line_to_ratings_or_quarantine(spark, odd_data, out):
    ingest = LineIngest(spark, out).catch_up(
        stream_table(spark, odd_data, "rating_lines")
    )
    invalid_rows = [
        row
        for row in folders.read(odd_data, "rating_lines")
        if row[2] in folders.EDGE_CASE_LINES[5:]
    ]
    assert sorted(ingest.journal.read("quarantine").collect()) == invalid_rows
    rating_counts = Counter(ingest.journal.read("ratings").collect())
    assert len(rating_counts) == 5
    assert rating_counts[7, 0, -1, "  Mixed Case é ", datetime(2024, 3, 10, 2, 30)] == 2


def test_pairs_are_buffered_until_movie_exceeds_min_support(spark, tmp_path, out):
    def ingest_and_get_positives(*pairs: tuple[int, int]) -> list[tuple]:
        data = folders.write(tmp_path / "data", ratings=folders.make_ratings(pairs))
        feed = PositiveFeed(spark, out, min_support=2)
        return sorted(
            feed.catch_up(stream_table(spark, data, "ratings")).positives().collect()
        )

    assert ingest_and_get_positives((1, 9), (2, 9), (2, 9), (1, 8)) == []
    assert ingest_and_get_positives((1, 8), (2, 8), (3, 9)) == [(1, 9), (2, 9), (3, 9)]


def test_queue_writes_only_full_minibatches_exactly_once(spark, tmp_path, out):
    for start, end in ((0, 3), (3, 9), (9, 13)):
        triples = [(triple_id, 0, 1, 2, 3) for triple_id in range(start, end)]
        data = folders.write(tmp_path / "data", train_triples=triples, ratings=[])
    queue = TripleQueue(spark, out, read_table(spark, data, "ratings"), batch_size=4)
    queue.catch_up(stream_table(spark, data, "train_triples", files_per_delivery=1))
    rows_by_commit = [
        folders.read_parquet_rows(path, "queue_batch")
        for path in queue.journal.live_paths("batches")
    ]
    assert list(map(sorted, rows_by_commit)) == [
        [],
        [(1,)] * 4 + [(2,)] * 4,
        [(3,)] * 4,
    ]
    assert queue.queue().filter("waiting").select("triple_id").collect() == [(12,)]


def test_online_training_improves_fit_on_new_ratings(spark, medium_data):
    before = ReferenceModel.stored(medium_data)
    after = ReferenceModel.of(streams.stream_online_training(spark, medium_data))
    new_pairs = before.known(brute_force.read_pairs(medium_data, "new_ratings"))
    rated_pairs = new_pairs | brute_force.read_pairs(medium_data, "ratings")
    assert after.mean_z(new_pairs, rated_pairs) <= 0.98 * before.mean_z(
        new_pairs, rated_pairs
    )
    assert (after.users.keys(), after.movies.keys()) == (
        before.users.keys(),
        before.movies.keys(),
    )
    for user in before.users.keys() - brute_force.group_by_user(new_pairs).keys():
        assert list(after.users[user]) == list(before.users[user])


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="ratings.parquet"):
        streams.stream_latest_ratings(spark, str(tmp_path))


def test_stream_rejects_existing_output_without_checkpoint(spark, odd_data, tmp_path):
    streams.stream_ingest_rating_lines(spark, odd_data, str(tmp_path / "first"))
    ignore_checkpoint = shutil.ignore_patterns("_progress")
    shutil.copytree(tmp_path / "first", tmp_path / "copy", ignore=ignore_checkpoint)
    with pytest.raises(SavedStateError, match="progress"):
        streams.stream_ingest_rating_lines(spark, odd_data, str(tmp_path / "copy"))
