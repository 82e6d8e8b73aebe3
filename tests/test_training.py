"""Tests that compare training with a brute-force reference and check model quality."""

from __future__ import annotations

import json
import time
from dataclasses import replace

import numpy as np
import pytest
from duelrank.params import DEFAULT, Params
from duelrank.sources.tables import read_table
from tests import folders
from tests.brute_force import ReferenceModel, read_queued_batches

AGGRESSIVE_PARAMS = Params(
    learning_rate=0.3,
    user_regularization=0.1,
    positive_regularization=0.2,
    negative_regularization=0.3,
    bias_regularization=0.4,
)

SHORT_RUN_PARAMS = Params(
    steps=12, batch_size=None, learning_rate=1.0, init_low=-0.1, init_high=0.1
)

# Users like movies whose ID has the same parity as their own; one positive per user is held out.
POSITIVE_PAIRS = {
    (user, movie) for user in range(40) for movie in range(20) if user % 2 == movie % 2
}
HELD_OUT_PAIRS = {(user, user % 20) for user in range(40)}


@pytest.fixture
def planted_data(tmp_path) -> str:
    """Write ratings with two preference clusters, nulls, duplicates and a single-rater movie."""
    edge_cases = [
        (None, 1, None, None, None),
        (0, None, np.nan, "", None),
        (0, 99, None, None, None),
    ] * 3
    new_ratings = [
        (*row, folders.NOON)
        for row in [*folders.make_ratings([*HELD_OUT_PAIRS, (77, 1)]), *edge_cases]
    ]
    ratings = [*folders.make_ratings(POSITIVE_PAIRS - HELD_OUT_PAIRS), *edge_cases]
    return folders.write(tmp_path / "planted", ratings=ratings, new_ratings=new_ratings)


def _history(data_dir: str, params: Params = DEFAULT) -> list[ReferenceModel]:
    return list(
        ReferenceModel.stored(data_dir).history(read_queued_batches(data_dir), params)
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"factors": 0},
        {"steps": -1},
        {"learning_rate": np.nan},
        {"init_low": 1},
        {"batch_size": 0},
    ],
)
def test_rejects_invalid_params(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Params(**settings)
