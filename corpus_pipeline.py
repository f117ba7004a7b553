"""Pipeline from raw documents to packed training sequences: filter, deduplicate (two passes), mix and pack.

Every stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the columns of ``docs``. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.cluster import resolve_output_dir
from pumpcast.llm import queries
from pumpcast.llm.lookups import unique_column_name
from pumpcast.llm.mixing import mix_sources
from pumpcast.llm.quality import QUALITY_THRESHOLD, score_quality
from pumpcast.llm.simhash import drop_near_duplicates
from pumpcast.llm.substrings import remove_repeated_passages

# Limit mixing to one epoch so that it does not reintroduce duplicates after deduplication.
RECIPE = replace(queries.RECIPE, max_epochs=1)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    model = queries.quality_model(
        spark, sf_dir, queries.read_corpus_table(spark, sf_dir, "documents")
    )
    score_col = unique_column_name(docs, "_score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. All texts without words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that lose all their words.

    Documents without duplicate passages are unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = remove_repeated_passages(nested_df, queries.PASSAGE_WORDS)
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return (
        deduped_df.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Select documents to fill the recipe's word budgets."""
    epoch_col = unique_column_name(docs, "_epoch")
    return mix_sources(docs, RECIPE, epoch=epoch_col).drop(epoch_col)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, treating null text as empty, and return each chunk's token ids and sequence position."""
    return queries.packed_pieces(docs, keep_ids=True)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to ``<output>/<stage>`` and read back.

    ``output`` must be a new path, and defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = resolve_output_dir(spark, output)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
