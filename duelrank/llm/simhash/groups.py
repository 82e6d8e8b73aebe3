"""Cluster near-duplicate documents by the Hamming distance between their fingerprints.

Each distinct fingerprint is a graph node. Its 64 bits are split into ``radius + 2`` bands, so two
fingerprints within the radius agree on at least two bands and share the *bucket* for that pair.
Large buckets are split into parts, and each pair of parts forms a *cell*. Each cell runs a
bit-sliced search and emits a spanning forest instead of all matching pairs, which preserves the
connected components exactly.

Text is lowercased (ASCII only) and split on ASCII whitespace. A text shorter than the shingle size
forms a single shingle. Null or blank text gets fingerprint 0, which is matched like any other.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from duelrank.llm.arrays import run_offsets
from duelrank.llm.corpus import cast_id, add_document_keys, store_narrow, text_or_empty
from duelrank.llm.simhash.bit_slices import find_close_pairs
from duelrank.llm.simhash.components import (
    EDGE_SCHEMA,
    find_connected_components,
    union_components,
)
from duelrank.llm.simhash.fingerprints import with_fingerprints
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.operators.sizing import repartition_small_input, choose_partition_count
from duelrank.sources.scratch import materialize

MAX_RADIUS = 14
_ROWS_PER_SHARD = (2**12, 2**18)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 3, part_size: int = 2**11
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Duplicate input rows are preserved. Rows with a null id still connect other rows, and a group
    with only null ids has a null ``component_id``. ``part_size`` bounds the cell size and does not
    affect the result.
    """
    fingerprints = materialize(
        with_fingerprints(
            repartition_small_input(docs), text_or_empty(), [cast_id()], shingle
        )
    )
    store = partial(store_narrow, count=fingerprints.count())
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    nodes = store(_with_component_roots(nodes, radius, part_size))
    groups = store(nodes.groupBy("root").agg(F.min("first_id").alias("component_id")))
    component_ids = store(
        join_lookups(nodes, Lookup(groups, "root")).drop("root", "first_id")
    )
    labeled_docs = join_lookups(fingerprints, Lookup(component_ids, "fingerprint"))
    return labeled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, part_size: int = 2**11
) -> DataFrame:
    """Keep exactly one row per group, with all columns, choosing the smallest id (nulls last)."""
    key_cols = [col("id"), col("digest")]
    keyed_docs = add_document_keys(repartition_small_input(docs))
    fingerprints = materialize(
        with_fingerprints(keyed_docs, text_or_empty("row.text"), key_cols, shingle)
    )
    store = partial(store_narrow, count=fingerprints.count())
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(F.min(struct(*key_cols)).alias("first"))
    )
    groups = _with_component_roots(nodes, radius, part_size).groupBy("root")
    canonical_keys = store(groups.agg(F.min("first").alias("first")).select("first.*"))
    distinct_docs = (
        add_document_keys(docs).groupBy(*key_cols).agg(first("row").alias("row"))
    )
    return distinct_docs.join(canonical_keys, ["id", "digest"]).select("row.*")


def link_fingerprints(nodes: DataFrame, radius: int, part_size: int) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within ``radius``.

    ``nodes`` must be a materialized table of distinct fingerprints.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"the radius must be from 0 to {MAX_RADIUS} bits, not {radius}"
        )
    masks = _bucket_masks(radius)
    bucket_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    members = nodes.select("fingerprint", explode(array(*bucket_keys)).alias("bucket"))
    candidate_buckets = members.groupBy("bucket").count().filter("count > 1")
    candidate_buckets = candidate_buckets.withColumn(
        "parts", ceil(col("count") / part_size)
    )
    buckets = store_narrow(candidate_buckets, nodes.count() * len(masks))
    num_rows = buckets.agg(F.sum(col("count") * col("parts"))).first()[0] or 0
    part_pair = pmod(xxhash64("fingerprint"), "parts"), col("other_part")
    cell_key = xxhash64("bucket", least(*part_pair), greatest(*part_pair))
    num_shards = choose_partition_count(nodes.sparkSession, num_rows, *_ROWS_PER_SHARD)
    return (
        join_lookups(members, Lookup(buckets, "bucket"))
        .withColumn("other_part", explode(expr("sequence(0, parts - 1)")))
        .select("fingerprint", cell_key.alias("cell"))
        .withColumn("shard", pmod("cell", num_shards).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _spanning_forest(shard, radius), EDGE_SCHEMA)
    )


def _with_component_roots(nodes: DataFrame, radius: int, part_size: int) -> DataFrame:
    roots = find_connected_components(link_fingerprints(nodes, radius, part_size)).toDF(
        "fingerprint", "root"
    )
    joined = join_lookups(nodes, Lookup(roots, "fingerprint", "left"))
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _bucket_masks(radius: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of bands.

    Bands are interleaved so that fingerprints in the same bucket can differ every few bit planes.
    """
    bands = [
        sum(1 << bit for bit in range(start, 64, radius + 2))
        for start in range(radius + 2)
    ]
    return [
        ((band_a | band_b) ^ 2**63) - 2**63 for band_a, band_b in combinations(bands, 2)
    ]


def _spanning_forest(shard: pa.Table, radius: int) -> pa.Table:
    shard = shard.sort_by([("cell", "ascending"), ("fingerprint", "ascending")])
    nodes = shard["fingerprint"].to_numpy()
    cell_offsets = run_offsets(shard["cell"].to_numpy())
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(
        nodes, np.repeat(cell_offsets[1:], np.diff(cell_offsets)), radius
    ):
        roots = union_components(roots, left, right)
    return pa.table({"node": nodes, "parent": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
