"""Jobs that run model health checks, export the model and import previous exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelrank.model import Model, vector_length
from duelrank.operators import factors
from duelrank.operators.ratings import positives
from duelrank.operators.sizing import repartition_small_input
from duelrank.params import DEFAULT
from duelrank.sources import documents
from duelrank.sources.exports import Export
from duelrank.sources.scratch import materialize, resolve_output_dir
from duelrank.sources.tables import DataFolder, read_table, read_tables, write_table


def factor_statistics(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute summary statistics (mean, dispersion, range) for each stored factor and the bias."""
    return factors.statistics(Model.read(spark, data_dir))


def model_coverage(
    spark: SparkSession, data_dir: DataFolder, min_support: int = 1
) -> DataFrame:
    """Reconcile the stored model with the current training set to find missing or stale factors."""
    ratings = read_table(spark, data_dir, "ratings")
    return factors.reconcile(
        Model.read(spark, data_dir), positives(ratings, min_support)
    )


def export_model(
    spark: SparkSession, data_dir: DataFolder, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored model as three tables under ``export`` and return the exported values."""
    output_path = resolve_output_dir(spark, output_dir, "export_model")
    model = Model.read(spark, data_dir)
    return Export.write(
        Model(repartition_small_input(model.users), model.movies),
        f"{output_path}/export",
    ).numbers()


def export_factor_documents(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    ids_per_document: int = documents.IDS_PER_DOCUMENT,
) -> DataFrame:
    """Export the factors as newline-delimited JSON documents of bounded size.

    User factors are written to ``user_factors.json`` and movie factors to ``movie_factors.json``.
    """
    output_path = resolve_output_dir(spark, output_dir, "export_factor_documents")
    model = Model.read(spark, data_dir)
    return documents.publish_documents(
        model, output_path, ["user", "movie"], ids_per_document
    )


def export_bias_documents(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    ids_per_document: int = documents.IDS_PER_DOCUMENT,
) -> DataFrame:
    """Export the biases to ``movie_biases.json``, chunked to match the factor documents.

    Consumers of the factor documents need the biases to compute scores.
    """
    output_path = resolve_output_dir(spark, output_dir, "export_bias_documents")
    model = Model.read(spark, data_dir)
    return documents.publish_documents(
        model, output_path, ["bias"], ids_per_document
    ).drop("kind")


def import_saved_factors(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    length: int = DEFAULT.factors,
) -> DataFrame:
    """Parse the documents in ``saved_factors`` and return the latest value of each factor.

    Malformed documents are written to ``quarantine`` with their ids and bodies.
    """
    output_path = resolve_output_dir(spark, output_dir, "import_saved_factors")
    parsed = documents.parse_documents(
        read_table(spark, data_dir, "saved_factors"), length
    )
    malformed_body_expr = "IF(factors IS NULL, body, NULL) AS body"
    parsed = materialize(parsed.selectExpr("* EXCEPT (body)", malformed_body_expr))
    write_table(
        parsed.filter("factors IS NULL").drop("factors"), f"{output_path}/quarantine"
    )
    return documents.newest_values(parsed, "user_id")


def user_factor_drift(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Measure each user's vector drift since every export that contains the complete vector."""
    saved_factors, user_factors = read_tables(
        spark, data_dir, "saved_factors", "user_factors"
    )
    length = vector_length(user_factors)
    parsed = documents.parse_documents(saved_factors, length)
    drift = factors.drift(
        documents.document_vectors(parsed, "user_id", length), user_factors
    )
    return drift.selectExpr("doc_id", "user_id", "saved_at", "distance", "cosine")
