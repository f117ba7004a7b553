"""Results must be deterministic when failed tasks are retried and emit their rows in a different order."""

import pytest
from pyspark.sql import functions as F

from pumpcast.llm.packing import pack_pieces
from pumpcast.llm.simhash import near_duplicate_classes
from pumpcast.llm.substrings import remove_repeated_passages
from tests.llm.corpus import documents, generate_text
from tests.test_retries import inject_task_failures


def pack_characters(docs):
    return pack_pieces(
        docs.select(
            "doc_id", F.lit(0).alias("piece"), F.length("text").alias("length")
        ),
        1000,
    )


@pytest.mark.parametrize(
    "operator", [near_duplicate_classes, remove_repeated_passages, pack_characters]
)
def test_results_are_deterministic_under_task_retries(spark, operator):
    docs = documents(
        spark, [(n, generate_text(n % 70, 20 + n % 50)) for n in range(400)]
    )
    assert sorted(operator(inject_task_failures(docs)).collect()) == sorted(
        operator(docs).collect()
    )
