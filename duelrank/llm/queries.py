"""Jobs that run each operator on the full tables in a data directory and return a flat report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, size

from duelrank.llm.corpus import in_fold, read
from duelrank.llm.decontamination import overlap_report
from duelrank.llm.language import fit_languages, identify_languages
from duelrank.llm.lm import score_texts
from duelrank.llm.mixing import allocate_copies
from duelrank.llm.neighbours import nearest_neighbours
from duelrank.llm.repeats import find_repeats
from duelrank.llm.simhash import near_duplicate_groups
from duelrank.llm.tokens import count_tokens
from duelrank.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from duelrank.llm.warc import read_archive, write_archive
from duelrank.sources.scratch import resolve_output_dir
from duelrank.sources.tables import DataFolder

TOKEN_LIMIT = 2048
_TOXICITY_FOLD = (0, 5)
_LANGUAGE_FOLD = (2, 4)


def context_tree_scores(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Score each document's likelihood under a model trained on 80% of the documents."""
    return score_texts(read(spark, data_dir, "documents"), held_out=in_fold(1, 5))


def benchmark_overlap(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return overlap_report(docs, benchmark, ngram=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_model(spark: SparkSession, data_dir: DataFolder) -> ToxicityModel:
    """Train the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    train_labels = read(spark, data_dir, "labels").filter(~in_fold(*_TOXICITY_FOLD))
    return fit_toxicity(read(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        in_fold(*_TOXICITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def token_counts(
    spark: SparkSession, data_dir: DataFolder, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens by ``word_bpe_49k.json``, by default in ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    counts = count_tokens(
        read(spark, data_dir, "documents"), tokenizer_path, drops_white_space=True
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def embedding_neighbours(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def document_languages(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Predict each document's primary language, training on 75% of the documents."""
    docs = read(spark, data_dir, "documents")
    profiles = fit_languages(docs.filter(~in_fold(*_LANGUAGE_FOLD)))
    return identify_languages(docs, profiles).select(
        "doc_id",
        in_fold(*_LANGUAGE_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Allocate copies with cyclic source weights 5, 2, 1, a 150% word budget and a 2-copy cap."""
    return allocate_copies(docs, weights=(5, 2, 1), budget=1.5, max_repeats=2)


def source_mix(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    return standard_mix(read(spark, data_dir, "documents")).selectExpr(
        "bigint(row.doc_id) AS doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return find_repeats(read(spark, data_dir, "documents"), window=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles differ in at most 3 bits."""
    groups = near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(
    spark: SparkSession, data_dir: DataFolder, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and list its records."""
    archive_dir = resolve_output_dir(spark, output_dir, "archived_pages")
    write_archive(read(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archive(spark, archive_dir).select(columns)
