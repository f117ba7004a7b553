"""Task retries must not change any result."""

import numpy as np
from pyspark import TaskContext
from pumpcast.operators.numbering import with_stable_ids
from pumpcast.plans.datasets_sql import BUILD_DATASET
from tests.builders import table


def inject_task_failures(df):
    """Make every task fail after its first batch, then emit its rows in reverse order on retry."""

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from list(batches)[:1]
            raise OSError("made-up loss of an executor")
        yield from (batch[::-1] for batch in reversed(list(batches)))

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_tiebreaker_ids_are_stable_across_retries(spark):
    tied_df = spark.range(0, 400, numPartitions=2).selectExpr(
        "id % 2 as key", "nullif(id % 90, 0) as value"
    )
    expected, retried = (
        with_stable_ids(df, "id").orderBy("key", "id").collect()
        for df in (tied_df, inject_task_failures(tied_df))
    )
    assert retried == expected and len({row.id for row in expected}) == 400
