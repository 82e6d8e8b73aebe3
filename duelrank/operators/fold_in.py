"""Fold new users into a model by fitting their vectors with the movie factors held fixed.

With the movies fixed, each user is a small, independent regularized logistic regression. A Newton
step needs only a few sums over the user's triples. Most users fit in a single group and run all
their steps within one task. Users whose triples exceed the group size are split across shards, and
Spark aggregates the partial sums at each step. Both paths perform the same steps.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duelrank.functions import vectors
from duelrank.functions.arrays import logistic, to_matrix, to_list_array
from duelrank.model import Model
from duelrank.operators.encoding import number_movies
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.operators.objective import with_movie_vectors
from duelrank.operators.ratings import select_valid_pairs
from duelrank.operators.sizing import choose_partition_count
from duelrank.operators.unrated import add_negatives
from duelrank.params import DEFAULT, Params
from duelrank.session import run_concurrently
from duelrank.sources.scratch import materialize

NEGATIVES = 8
STEPS = 12
TRIPLES_PER_GROUP = 2**15

_MAX_GROUPS_PER_TASK = 64
_MIN_CURVATURE = 1e-9

_SHARD_KEYS = ["user_id", "shard"]
_STATE_SCHEMA = "user_id bigint, shard bigint, state array<double>"
_SUMS_SCHEMA = f"{_STATE_SCHEMA}, sums array<double>"


def fold_in(
    ratings: DataFrame,
    model: Model,
    params: Params = DEFAULT,
    num_negatives: int = NEGATIVES,
    steps: int = STEPS,
) -> DataFrame:
    """Return ``user_id`` and a fitted ``v`` for each new user who rated a movie in the model.

    Samples ``num_negatives`` unrated movies per pair. A user who has rated every movie has no
    preference to learn from, and gets a zero vector.
    """
    if num_negatives < 1 or steps < 1:
        raise ValueError("negatives and steps must be at least 1")
    new_user_pairs = join_lookups(
        select_valid_pairs(ratings),
        Lookup(model.user_ids, "user_id", "anti"),
        Lookup(model.movie_ids, "movie_id", "semi"),
    )
    pairs, catalogue = run_concurrently(
        model.spark,
        lambda: materialize(new_user_pairs.distinct()),
        lambda: number_movies(model.movie_ids),
    )
    shard_count_expr = f"ceil(count * {num_negatives} / {TRIPLES_PER_GROUP}) AS shards"
    triples, users = run_concurrently(
        model.spark,
        lambda: materialize(
            add_negatives(pairs, pairs, catalogue, params.seed, num_negatives)
        ),
        lambda: materialize(
            pairs.groupBy("user_id").count().selectExpr("*", shard_count_expr)
        ),
    )
    num_pairs, max_shards = (
        n or 1 for n in users.selectExpr("sum(count)", "max(shards)").first()
    )
    sharded = join_lookups(triples, Lookup(users.drop("count"), "user_id"))
    sharded = materialize(
        sharded.selectExpr("*", "pmod(xxhash64(pos_movie_id), shards) AS shard")
    )

    def compute_diffs(df: DataFrame) -> DataFrame:
        diff_exprs = f"{vectors.subtract('i', 'j')} AS gap", "bi - bj AS lead"
        return with_movie_vectors(df, model).selectExpr("user_id", "shard", *diff_exprs)

    solver = _NewtonSolver(model.factors, params.user_regularization, steps)
    num_groups = math.ceil(num_pairs * num_negatives / TRIPLES_PER_GROUP)
    fitted = _fit_in_groups(
        solver, compute_diffs(sharded.filter("shards = 1")), num_groups
    )
    if max_shards > 1:
        multi_shard_inputs = compute_diffs(sharded.filter("shards > 1")), users.filter(
            "shards > 1"
        )
        fitted = fitted.union(_fit_in_shards(solver, *multi_shard_inputs))
    return users.join(fitted, "user_id", "left").selectExpr(
        "user_id", f"coalesce(v, array_repeat(0D, {model.factors})) AS v"
    )


def _fit_in_groups(
    solver: _NewtonSolver, triples: DataFrame, num_groups: int
) -> DataFrame:
    return (
        triples.selectExpr("*", f"pmod(xxhash64(user_id), {num_groups}) AS group_no")
        .repartition(
            choose_partition_count(
                triples.sparkSession, num_groups, 1, _MAX_GROUPS_PER_TASK
            ),
            "group_no",
        )
        .groupBy("group_no")
        .applyInArrow(
            lambda table: solver.fit_group(table), "user_id bigint, v array<double>"
        )
    )


def _fit_in_shards(
    solver: _NewtonSolver, triples: DataFrame, users: DataFrame
) -> DataFrame:
    shards = materialize(triples).groupBy(*_SHARD_KEYS)
    states = users.selectExpr("user_id", "explode(sequence(0, shards - 1)) AS shard")
    states = materialize(states.withColumn("state", lit(solver.start.tolist())))
    for _ in range(solver.passes):
        states = materialize(
            shards.cogroup(states.groupBy(*_SHARD_KEYS))
            .applyInArrow(
                lambda table, shard: solver.sum_shard(table, shard), _SUMS_SCHEMA
            )
            .groupBy("user_id")
            .applyInArrow(lambda table: solver.advance_shards(table), _STATE_SCHEMA)
        )
    return states.filter("shard = 0").selectExpr(
        "user_id", f"slice(state, 1, {solver.factors})"
    )


class _NewtonSolver:
    """Newton's method with backtracking: starts at zero, halves steps that worsen the objective.

    Each triple is represented by the vector difference (``gap``) and bias difference (``lead``)
    between its positive and negative movies. A *state* is a flat array concatenating the best
    vector so far, the next candidate vector and the best objective value.
    """

    def __init__(self, factors: int, regularization: float, steps: int) -> None:
        self.factors = factors
        self._decay = regularization
        self.passes = steps + 1
        self.start = np.append(np.zeros(2 * factors), np.inf)

    def fit_group(self, triples: pa.Table) -> pa.Table:
        """Run all Newton steps for each user in a group."""
        triples = triples.sort_by("user_id")
        user_ids, offsets = np.unique(triples["user_id"], return_index=True)
        columns = to_matrix(triples["gap"]), triples["lead"].to_numpy()
        by_user = (np.split(column, offsets[1:]) for column in columns)
        states = np.tile(self.start, (len(user_ids), 1))
        for state, vector_diff, bias_diff in zip(states, *by_user, strict=True):
            for _ in range(self.passes):
                state[:] = self._advance(
                    state, self._sums(state, vector_diff, bias_diff)
                )
        return pa.table(
            {"user_id": user_ids, "v": to_list_array(states[:, : self.factors])}
        )

    def sum_shard(self, triples: pa.Table, shard: pa.Table) -> pa.Table:
        """Append the partial ``sums`` over a shard's triples to its state row."""
        vector_diff = (
            to_matrix(triples["gap"]) if len(triples) else np.empty((0, self.factors))
        )
        sums = self._sums(
            to_matrix(shard["state"])[0], vector_diff, triples["lead"].to_numpy()
        )
        return shard.append_column("sums", to_list_array(sums[None]))

    def advance_shards(self, shards: pa.Table) -> pa.Table:
        """Combine a user's partial sums, take one step and copy the new state to every shard."""
        shards = shards.sort_by("shard")
        state = self._advance(
            to_matrix(shards["state"])[0], to_matrix(shards["sums"]).sum(axis=0)
        )
        states = to_list_array(np.tile(state, (len(shards), 1)))
        return shards.select(_SHARD_KEYS).append_column("state", states)

    def _sums(
        self, state: np.ndarray, vector_diff: np.ndarray, bias_diff: np.ndarray
    ) -> np.ndarray:
        """Return the triple count, loss, negative gradient and Hessian at the candidate vector."""
        margin = vector_diff @ state[self.factors : -1] + bias_diff
        z = logistic(-margin)
        loss = np.logaddexp(0, -margin).sum()
        hessian = (vector_diff.T * (z * (1 - z))) @ vector_diff
        return np.concatenate([[len(z), loss], z @ vector_diff, hessian.ravel()])

    def _advance(self, state: np.ndarray, sums: np.ndarray) -> np.ndarray:
        best, candidate = state[:-1].reshape(2, -1)
        count = max(sums[0], 1)
        loss = sums[1] / count
        means = sums[2:].reshape(-1, self.factors) / count
        objective = loss + self._decay * (candidate @ candidate) / 2
        # The tolerance stops rounding error from triggering backtracking once steps are tiny.
        if objective > state[-1] * (1 + 1e-12):
            return np.concatenate([best, (best + candidate) / 2, state[-1:]])
        hessian = means[1:] + max(self._decay, _MIN_CURVATURE) * np.eye(self.factors)
        step = np.linalg.solve(hessian, means[0] - self._decay * candidate)
        return np.concatenate([candidate, candidate + step, [objective]])
