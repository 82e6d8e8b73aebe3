"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a session, the previous stage's full output, and the data directory, and returns
documents with the same columns. Handling of nulls, duplicate rows and empty tables is documented
per stage; extra columns pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from duelrank.llm.corpus import read
from duelrank.llm.decontamination import remove_documents
from duelrank.llm.mixing import repeat_rows
from duelrank.llm.queries import standard_mix, toxicity_model
from duelrank.llm.repeats import remove_repeats
from duelrank.llm.simhash import drop_near_duplicates
from duelrank.llm.toxicity import drop_toxic
from duelrank.sources.scratch import ScratchFolder, scratch_scope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    No rows are dropped, and null text stays null.
    """
    deduped_df = remove_repeats(docs, window=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Rows with null text are kept."""
    return remove_documents(docs, read(spark, sf_dir, "benchmark"), ngram=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the standard mix. Texts with no words are excluded."""
    return repeat_rows(standard_mix(docs))


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. The previous checkpoint is then deleted.
    """
    docs = read(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchFolder(spark)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            checkpoint.write(result_df)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.read(result_df.schema)
        previous_checkpoint = checkpoint
    return docs
