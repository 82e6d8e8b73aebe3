"""Naive per-triple reference implementations of training and scoring, used to verify the jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from duelrank.params import DEFAULT, Params
from tests import folders

Pairs = set[tuple[int, int]]


@dataclass
class ReferenceModel:
    """In-memory model with factor vectors and biases keyed by ID."""

    users: dict[int, np.ndarray]
    movies: dict[int, np.ndarray]
    biases: dict[int, float]

    @classmethod
    def stored(cls, data_dir: str) -> ReferenceModel:
        movies = folders.read(data_dir, "movie_factors")
        return cls(
            {user: np.array(v) for user, v in folders.read(data_dir, "user_factors")},
            {movie: np.array(v) for movie, v, _ in movies},
            {movie: bias for movie, _, bias in movies},
        )

    @classmethod
    def of(cls, factors_df: DataFrame) -> ReferenceModel:
        """Build a model from rows of ``kind``, ``entity_id``, ``factor_idx`` and ``value``."""
        values = {"user": defaultdict(list), "movie": defaultdict(list)}
        for kind, entity_id, index, value in sorted(factors_df.collect()):
            assert index == len(values[kind][entity_id]) - (
                kind == "movie"
            ) and np.isfinite(value)
            values[kind][entity_id].append(value)
        return cls(
            {user: np.array(v) for user, v in values["user"].items()},
            {movie: np.array(v[1:]) for movie, v in values["movie"].items()},
            {movie: v[0] for movie, v in values["movie"].items()},
        )

    def assert_equals(self, other: ReferenceModel) -> None:
        for actual, expected in zip(
            vars(self).values(), vars(other).values(), strict=True
        ):
            assert actual.keys() == expected.keys()
            for key, value in actual.items():
                np.testing.assert_allclose(value, expected[key], rtol=1e-8, atol=1e-10)

    def score(self, user: int, movie: int) -> float:
        return self.users[user] @ self.movies[movie] + self.biases[movie]

    def step(
        self, triples: Iterable[tuple], params: Params = DEFAULT
    ) -> ReferenceModel:
        user_grads, movie_grads, bias_grads = (defaultdict(list) for _ in range(3))
        for user, pos, neg, z in self._weighed(triples):
            u = self.users[user]
            i = self.movies[pos]
            j = self.movies[neg]
            user_grads[user].append(z * (i - j) - params.user_regularization * u)
            movie_grads[pos].append(z * u - params.positive_regularization * i)
            movie_grads[neg].append(-z * u - params.negative_regularization * j)
            bias_grads[pos].append(z - params.bias_regularization * self.biases[pos])
            bias_grads[neg].append(-z - params.bias_regularization * self.biases[neg])

        def apply_gradients(values: dict, gradients: dict) -> dict:
            steps = {
                key: params.learning_rate * np.mean(g, axis=0)
                for key, g in gradients.items()
            }
            return {key: value + steps.get(key, 0) for key, value in values.items()}

        return ReferenceModel(
            *map(
                apply_gradients,
                vars(self).values(),
                (user_grads, movie_grads, bias_grads),
            )
        )

    def history(
        self, batches: Iterable[list], params: Params = DEFAULT
    ) -> Iterator[ReferenceModel]:
        """Yield this model, then the updated model after each batch."""
        yield (model := self)
        for batch in batches:
            yield (model := model.step(batch, params))

    def loss(
        self, triples: Iterable[tuple], params: Params = DEFAULT
    ) -> tuple[float, float]:
        """Return the ranking loss and the total loss including regularization."""
        ranking_loss = penalty = 0.0
        for user, pos, neg, z in self._weighed(triples):
            ranking_loss += z
            penalty += params.user_regularization * sum(self.users[user] ** 2)
            penalty += params.positive_regularization * sum(self.movies[pos] ** 2)
            penalty += params.negative_regularization * sum(self.movies[neg] ** 2)
            penalty += params.bias_regularization * (
                self.biases[pos] ** 2 + self.biases[neg] ** 2
            )
        return ranking_loss, ranking_loss + penalty / 2

    def ordered(self, triples: Iterable[tuple]) -> tuple[int, float]:
        """Count the scorable triples and the correctly ranked ones, with ties counting as half."""
        margins = [
            self.score(u, i) - self.score(u, j) for u, i, j, _ in self._weighed(triples)
        ]
        return len(margins), sum((np.sign(margins) + 1) / 2)

    def margins(
        self, positive_pairs: Pairs, rated_pairs: Pairs | None = None
    ) -> Iterator[np.ndarray]:
        """Yield each user's pairwise score margins between positive and unrated movies."""
        ids = np.array(list(self.movies))
        vectors = np.array([self.movies[movie] for movie in self.movies])
        biases = np.array([self.biases[movie] for movie in self.movies])
        seen = group_by_user(rated_pairs or positive_pairs)
        for user, movies in group_by_user(positive_pairs).items():
            scores = (vectors * self.users[user]).sum(axis=1) + biases
            yield np.subtract.outer(
                scores[np.isin(ids, movies)], scores[~np.isin(ids, seen[user])]
            )

    def auc(self, positive_pairs: Pairs, rated_pairs: Pairs | None = None) -> float:
        return _mean(
            (np.sign(margins) + 1) / 2
            for margins in self.margins(positive_pairs, rated_pairs)
        )

    def mean_z(self, positive_pairs: Pairs, rated_pairs: Pairs | None = None) -> float:
        return _mean(map(weight, self.margins(positive_pairs, rated_pairs)))

    def known(self, pairs: Pairs) -> Pairs:
        return {
            pair for pair in pairs if pair[0] in self.users and pair[1] in self.movies
        }

    def _weighed(self, triples: Iterable[tuple]) -> Iterator[tuple]:
        for *_, user, pos, neg in triples:
            if user in self.users and pos in self.movies and neg in self.movies:
                yield user, pos, neg, weight(
                    self.score(user, pos) - self.score(user, neg)
                )


def weight(margin: np.ndarray | float) -> np.ndarray | float:
    """Return the gradient weight, 1 / (1 + exp(margin))."""
    return (1 - np.tanh(margin / 2)) / 2


def read_pairs(data_dir: str, *tables: str) -> Pairs:
    rows = (row[:2] for table in tables for row in folders.read(data_dir, table))
    return {pair for pair in rows if None not in pair}


def positives(data_dir: str, *tables: str) -> Pairs:
    distinct_pairs = read_pairs(data_dir, *(tables or ["ratings"]))
    support = Counter(movie for _, movie in distinct_pairs)
    return {(user, movie) for user, movie in distinct_pairs if support[movie] > 1}


def group_by_user(pairs: Iterable[tuple[int, int]]) -> dict[int, list[int]]:
    movies_by_user = defaultdict(list)
    for user, movie in pairs:
        movies_by_user[user].append(movie)
    return movies_by_user


def popularity_model(positive_pairs: Pairs) -> ReferenceModel:
    """Build a baseline model that scores each movie by its number of positive pairs."""
    support = Counter(movie for _, movie in positive_pairs)
    users, movies = (
        dict.fromkeys(ids, np.zeros(1))
        for ids in (group_by_user(positive_pairs), support)
    )
    return ReferenceModel(users, movies, support)


def read_queued_batches(data_dir: str) -> list[list[tuple]]:
    """Return the rows of ``train_triples`` grouped by ``batch_no``, in ascending order."""
    rows = folders.read(data_dir, "train_triples")
    batch_numbers = sorted({row[1] for row in rows})
    return [[row for row in rows if row[1] == batch_no] for batch_no in batch_numbers]


def _mean(arrays: Iterable[np.ndarray]) -> float:
    total, count = np.sum([(array.sum(), array.size) for array in arrays], axis=0)
    return total / count
