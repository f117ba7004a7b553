"""Build, validate and maintain window datasets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pumpcast.cluster import resolve_output_dir
from pumpcast.domain import DAY_KEY, WINDOW_KEY, WindowShape
from pumpcast.jobs import datasets
from pumpcast.jobs.loads import apply_calendar_loads
from pumpcast.jobs.window_store import WindowStore
from pumpcast.operators import batches, splits, windows
from pumpcast.operators.features import to_float32
from pumpcast.operators.window_quality import measure_time_gaps, measure_yield
from pumpcast.sources.catalog import read_log, read_table
from pumpcast.sources.datasets import read_dataset, write_dataset
from pumpcast.sources.exports import EXPORT_HEADER, restore_export_files
from pumpcast.sources.literals import create_dataframe
from pumpcast.sources.reports import store_report

_DATASET_COLUMNS = (*WINDOW_KEY, "start_ts", "split_name", "x", "y")
_SHAPE_SCHEMA = "context_len int, n_steps int, n_channels int, n_targets int"


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shape: WindowShape = WindowShape(60),
) -> DataFrame:
    """Build and write the five-hour dataset from the pump log, split 80/10/10 chronologically."""
    output = resolve_output_dir(spark, output)
    datasets.build_dataset(read_log(spark, data_dir), output, shape)
    return read_dataset(spark, output).select(*_DATASET_COLUMNS)


def build_dataset_from_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shape: WindowShape = WindowShape(120),
) -> DataFrame:
    """Build and write the ten-hour dataset from the archived export files."""
    output = resolve_output_dir(spark, output)
    files = restore_export_files(
        read_table(spark, data_dir, "export_lines"), f"{output}/files"
    )
    datasets.build_dataset_from_files(spark, files, output, shape, EXPORT_HEADER)
    return read_dataset(spark, f"{output}/windows").select(*_DATASET_COLUMNS)


def build_study_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 2.5, 5 and 10 hour datasets and summarize their splits."""
    log = read_log(spark, data_dir)
    return datasets.describe_splits(
        datasets.build_study_datasets(log, resolve_output_dir(spark, output))
    )


def refresh_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shape: WindowShape = WindowShape(60),
) -> DataFrame:
    """Incrementally merge the log into a window table by arrival month, recomputing only the affected days."""
    store = WindowStore(spark, resolve_output_dir(spark, output), shape)
    apply_calendar_loads(
        read_log(spark, data_dir).drop("pump_serial", "remark"),
        "received_at",
        store.blocks.revisions(),
        store.apply,
    )
    return store.windows().withColumn("last_load", F.col("last_load").cast("date"))


def assign_window_steps(
    spark: SparkSession, data_dir: str, shape: WindowShape = WindowShape(60)
) -> DataFrame:
    """Assign each reading to its five-hour block and label it as context, target or unused."""

    def assign_and_label(numbered: DataFrame) -> DataFrame:
        return windows.label_steps(windows.assign_windows(numbered, shape), shape)

    steps = windows.number_log(
        read_log(spark, data_dir), assign_and_label, blocks_of=shape
    )
    return steps.select(
        *DAY_KEY, "reading_no", "recid", "ts", "window_no", "step_no", "step_role"
    )


def window_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid windows, their share of the dataset, and data loss per patient and context length."""
    return measure_yield(read_log(spark, data_dir))


def window_time_gaps(
    spark: SparkSession, data_dir: str, shape: WindowShape = WindowShape(60)
) -> DataFrame:
    """Measure how far each five-hour window deviates from the five-minute sampling interval."""
    return windows.number_log(
        read_log(spark, data_dir), partial(measure_time_gaps, shape=shape)
    )


def single_day_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter the archived windows to those within one calendar day, and report how many are dropped."""
    archive = read_table(spark, data_dir, "window_archive")
    counts = F.count("*").alias("n_windows"), F.count_if(
        ~windows.lies_within_one_day()
    ).alias("n_dropped")
    store_report(archive.agg(*counts), resolve_output_dir(spark, output))
    return windows.keep_single_day_windows(archive).select(
        "window_id", "context_len", "split_name", "ptid", "log_date"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window count and tensor shapes for each split of the archived datasets."""
    return splits.split_summary(read_table(spark, data_dir, "window_archive"))


def store_and_load_split(
    spark: SparkSession, data_dir: str, output: str | None = None, split: str = "train"
) -> DataFrame:
    """Write the archived windows as datasets and report their splits, then load one split as float32 for training."""
    output = resolve_output_dir(spark, output)
    observation = Observation()
    shape_expr = "context_len, size(x) as n_steps, size(get(x, 0)) as n_channels, size(y) as n_targets"
    archive = read_table(spark, data_dir, "window_archive")
    write_dataset(
        archive.observe(
            observation, F.expr(f"collect_set(struct({shape_expr})) as shapes")
        ),
        output,
    )
    # Shapes are observed during the write and counts come from the file footers, so no tensors are re-read.
    shapes = create_dataframe(
        spark, (row.asDict() for row in observation.get["shapes"]), _SHAPE_SCHEMA
    )
    split_sizes = (
        read_dataset(spark, output)
        .groupBy("context_len", "split_name")
        .agg(F.count("*").alias("n_windows"))
    )
    store_report(split_sizes.join(shapes, "context_len"), output)
    return to_float32(read_dataset(spark, output, split)).selectExpr(
        "window_id",
        "context_len",
        "size(x) as n_steps",
        "size(x[0]) as n_channels",
        "size(y) as n_targets",
        "x",
        "y",
    )


def assign_batches(spark: SparkSession, data_dir: str, n_epochs: int = 3) -> DataFrame:
    """Assign the archived windows to mini-batches of 64 per epoch, reshuffling the train split deterministically."""
    return batches.assign_batches(
        read_table(spark, data_dir, "window_archive"), range(1, n_epochs + 1)
    )
