"""The gradient step of Bayesian personalized ranking (Rendle et al., UAI 2009).

In the notation of :mod:`duelrank.operators.objective`, a triple proposes these changes, each
times the learning rate::

    u:   z·(i - j) - user_regularization · u
    i:   z·u       - positive_regularization · i        bi:   z - bias_regularization · bi
    j:  -z·u       - negative_regularization · j        bj:  -z - bias_regularization · bj

A step moves each vector and bias by the *mean* of its proposals, with a movie's two roles pooled.
A movie that is in a third of all triples thus moves no further than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duelrank.functions import vectors
from duelrank.functions.sql import double_literal, exprs
from duelrank.model import BIAS_INDEX, Model
from duelrank.operators.objective import with_margins
from duelrank.params import Params


def compute_triple_updates(
    triples: DataFrame, model: Model, params: Params
) -> DataFrame:
    """For each triple and ``factor_idx``: ``user_update``, ``pos_update`` and ``neg_update``.

    The row with the bias index holds the changes of the two biases, and no user update.
    """
    rate = double_literal(params.learning_rate)
    bias_decay = double_literal(params.bias_regularization)
    u, i, j = (vectors.get_element(vector, "factor_idx") for vector in "uij")

    def movie_update(weight: str, own: str, decay: float, bias: str) -> str:
        return f"""{rate} * IF(
            factor_idx = {BIAS_INDEX},
            {weight} - {bias_decay} * {bias},
            {weight} * {u} - {double_literal(decay)} * {own}
        )"""

    # Exploding copies of z has it computed once for a triple; beside the explode, generated code
    # would compute it again for every factor.
    return (
        with_margins(triples, model)
        .selectExpr(
            "*", f"posexplode(array_repeat(z, {model.factors + 1})) AS (place, weight)"
        )
        .selectExpr("*", f"place + {BIAS_INDEX} AS factor_idx")
        .selectExpr(
            *triples.columns,
            "factor_idx",
            f"{rate} * (weight * ({i} - {j}) - {double_literal(params.user_regularization)} * {u})"
            " AS user_update",
            f"{movie_update('weight', i, params.positive_regularization, 'bi')} AS pos_update",
            f"{movie_update('-weight', j, params.negative_regularization, 'bj')} AS neg_update",
        )
    )


def compute_mean_updates(triples: DataFrame, model: Model, params: Params) -> DataFrame:
    """The mean proposal for each user and movie of the triples, from a single aggregation.

    Returns ``kind``, ``id``, the number of proposals in ``uses`` and of those as a negative in
    ``neg_count``, and the changes ``dv`` of the vector and ``db`` of a movie's bias.
    """
    roles = f"""stack(3,
        'user',  user_id,      false,  z, gap, {double_literal(params.user_regularization)},     u, NULL,
        'movie', pos_movie_id, false,  z, u,   {double_literal(params.positive_regularization)}, i, bi,
        'movie', neg_movie_id, true,  -z, u,   {double_literal(params.negative_regularization)}, j, bj
    ) AS (kind, id, is_negative, weight, pull, decay, own, bias)"""
    rate = double_literal(params.learning_rate)
    dv = vectors.elementwise_mean(
        lambda f: f"{rate} * (weight * {vectors.get_element('pull', f)} - decay * {vectors.get_element('own', f)})",
        model.factors,
    )
    db = f"avg({rate} * (weight - {double_literal(params.bias_regularization)} * bias))"
    counts = ("count(*) AS uses", "count_if(is_negative) AS neg_count")
    return (
        with_margins(triples, model)
        .selectExpr(roles)
        .groupBy("kind", "id")
        .agg(*exprs(*counts, f"{dv} AS dv", f"{db} AS db"))
    )


def select_user_updates(updates: DataFrame) -> DataFrame:
    """The users' mean updates as ``user_id``, ``factor_idx``, ``triples``, ``delta``."""
    return (
        updates.filter("kind = 'user'")
        .selectExpr("id", "uses", "posexplode(dv) AS (factor_idx, delta)")
        .selectExpr("id AS user_id", "factor_idx", "uses AS triples", "delta")
    )


def select_movie_updates(updates: DataFrame) -> DataFrame:
    """The movies' mean updates as ``movie_id``, ``factor_idx``, both role counts and ``delta``."""
    return (
        updates.filter("kind = 'movie'")
        .selectExpr("*", "posexplode(concat(array(db), dv)) AS (place, delta)")
        .selectExpr(
            "id AS movie_id",
            f"place + {BIAS_INDEX} AS factor_idx",
            "uses - neg_count AS pos_count",
            "neg_count",
            "delta",
        )
    )


def apply_updates(
    model: Model, updates: DataFrame, only_changed: bool = False
) -> DataFrame:
    """The model's :meth:`~duelrank.model.Model.entities` after adding their mean updates."""
    return (
        model.entities()
        .join(
            updates.hint("merge"), ["kind", "id"], "inner" if only_changed else "left"
        )
        .selectExpr(
            "kind",
            "id",
            f"{vectors.add('v', 'dv')} AS v",
            f"{vectors.null_safe_add('b', 'db')} AS b",
        )
    )


def step(
    model: Model, triples: DataFrame, params: Params, only_changed: bool = False
) -> DataFrame:
    """The model's entities after one step on ``triples``, computed from the values before it."""
    return apply_updates(
        model, compute_mean_updates(triples, model, params), only_changed
    )
