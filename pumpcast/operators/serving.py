"""Serve forecast requests.

A request either uploads its context or references a file. Many requests reference the same file, especially the
default, so each file is decoded and scored once per model, and only the twelve forecast values are joined back
to the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.operators.joins import broadcast_by_row_count
from pumpcast.operators.scoring import UNKNOWN_MODEL, Scorer

# Defaults for requests that omit the context or the model.
DEFAULT_CONTEXT = "one_sequence.npy"
DEFAULT_MODEL = "baseline_5hr"

# Requests for the same file are salted across this many join keys to avoid skew.
_N_SALTS = 1024

_REQUEST_COLUMNS = ("request_id", "endpoint", "model_id", "resolved_path")


def resolve_requests(
    requests: DataFrame,
    default_context: str = DEFAULT_CONTEXT,
    default_model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Apply defaults so that every request has either ``upload_bytes`` or a ``resolved_path``."""
    is_upload = F.col("endpoint") == "upload"
    path = F.when(~is_upload, F.nullif(F.col("file_path"), F.lit("")))
    upload = F.when(is_upload, F.col("upload_bytes"))
    return requests.select(
        "request_id",
        "endpoint",
        F.coalesce("model_id", F.lit(default_model)).alias("model_id"),
        F.when(upload.isNull(), F.coalesce(path, F.lit(default_context))).alias(
            "resolved_path"
        ),
        upload.alias("upload_bytes"),
    )


def score_requests(requests: DataFrame, files: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per resolved request with ``predicted_cgm`` or the first ``error``, deduplicating retries."""
    uploads = requests.filter(F.isnull("resolved_path")).dropDuplicates(["request_id"])
    return score_file_requests(requests, files, scorer).unionByName(
        scorer.answer(uploads, "upload_bytes")
    )


def score_file_requests(
    requests: DataFrame, files: DataFrame, scorer: Scorer
) -> DataFrame:
    """Like ``score_requests``, but only for requests that reference a file. Paths must match ``file_path`` exactly.

    If few files are requested, a broadcast join selects them for scoring, so no file contents are shuffled.
    """
    file_requests = requests.filter(F.isnotnull("resolved_path")).select(
        *_REQUEST_COLUMNS
    )
    file_requests = file_requests.withColumn(
        "salt", F.pmod(F.xxhash64("request_id"), F.lit(_N_SALTS))
    )
    requested_files = (
        file_requests.filter(scorer.knows())
        .groupBy("resolved_path", "model_id")
        .agg(F.collect_set("salt").alias("salts"))
    )
    # The request count is an upper bound on the number of (file, salt) pairs.
    requested_files = broadcast_by_row_count(requested_files, file_requests.count())
    matched_files = files.select(
        F.col("file_path").alias("resolved_path"), "npy_bytes"
    ).join(requested_files, "resolved_path")
    responses = (
        scorer.answer(matched_files)
        .withColumn("salt", F.explode("salts"))
        .drop("salts")
    )

    join_keys = ["resolved_path", "model_id", "salt"]
    unmatched_error = F.when(scorer.knows(), "not_found").otherwise(UNKNOWN_MODEL)
    error = F.when(F.isnull("predicted_cgm"), F.coalesce("error", unmatched_error))
    return (
        file_requests.distinct()
        .join(responses, join_keys, "left")
        .select(*_REQUEST_COLUMNS, error.alias("error"), "predicted_cgm")
    )


def forecast_by_length(files: DataFrame, scorer: Scorer) -> DataFrame:
    """Forecast each file with the model matching its context length. Model context lengths must be unique."""
    return scorer.answer_by_length(files.select("file_path", "npy_bytes"))
