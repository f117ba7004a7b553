"""Extra columns of any name and type must pass through operators unchanged, without affecting their behavior."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pumpcast.cluster import checkpoint
from tests.llm.corpus import DOCUMENT_SCHEMA, make_df, read_sample

INTERNAL_COLUMN_NAMES = """before bucket budget chunk component_id count domain draw epoch fingerprint id ids key label length
    n_removed n_tokens node number part parts piece quality removed row Score start value weight _key _VALUE""".split()
EDGE_CASE_COLUMNS = {
    "a.b c": "map('k', array(1))",
    "moment": "timestamp_ntz '2024-03-10 02:30:00'",
    "exact": "1.50BD",
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, data_root, no_broadcasts, name, stage
):
    data_dir = f"{data_root}/sf0.001"
    sample_rows = [
        tuple(doc.values()) for doc in read_sample(data_dir, "documents")[:30]
    ]
    edge_case_rows = [sample_rows[0], (None,) * 5, (None, *sample_rows[1][1:])]
    edge_case_rows += [(-1, "", "", "", 0), (-2, "\0 😀\n" * 50_000, "en", None, None)]
    extra_columns = dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("mine")) | {
        column: F.expr(expr) for column, expr in EDGE_CASE_COLUMNS.items()
    }
    docs = checkpoint(
        make_df(spark, DOCUMENT_SCHEMA, sample_rows + edge_case_rows).withColumns(
            extra_columns
        )
    )
    result_df = stage(spark, docs, data_dir)
    result_rows = result_df.collect()
    input_row = docs.first()
    if name == "best_fit_packing":
        assert sum(row.piece == 0 for row in result_rows) == len(
            sample_rows + edge_case_rows
        )
    else:
        assert result_df.dtypes == docs.dtypes
        assert len(result_rows) > 10 and all(
            row[5:] == input_row[5:] for row in result_rows
        )
