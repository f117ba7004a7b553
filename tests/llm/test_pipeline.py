import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import classes, deduplicate_spans, read_sample, simhash, words


def run_pipeline_stages(
    spark, sample_dir, tmp_path, table: pa.Table
) -> list[list[dict]]:
    """Run the pipeline on `table` and return the output rows of each stage."""
    pq.write_table(table, tmp_path / "documents.parquet")
    shutil.copy(f"{sample_dir}/labels.parquet", tmp_path)
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    return [
        pq.read_table(tmp_path / "stages" / name).to_pylist()
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    docs = {doc["doc_id"]: doc for doc in read_sample(sample_dir, "documents")}
    labels = {
        label["doc_id"]: label["quality"] for label in read_sample(sample_dir, "labels")
    }
    positives = [docs[doc_id] for doc_id, label in labels.items() if label]
    edge_cases = [
        positives[0],
        dict.fromkeys(positives[0]) | {"doc_id": 10**6},
        positives[1] | {"doc_id": -1, "lang": None, "source": None},
    ]
    colliding_cols = dict.fromkeys(["row", "_score", "epoch", "n_words", "key"], 7)
    table = pa.Table.from_pylist(
        [doc | colliding_cols for doc in [*docs.values(), *edge_cases]]
    )
    filtered, deduped, trimmed, mixed, packed = stages = run_pipeline_stages(
        spark, sample_dir, tmp_path, table
    )
    assert all(
        list(row) == table.column_names and row | colliding_cols == row
        for rows in stages[:-1]
        for row in rows
    )

    retained_ids = {row["doc_id"] for row in filtered}
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)

    roots = classes(
        {row["doc_id"]: simhash(row["text"]) for row in filtered},
        lambda a, b: (a ^ b).bit_count() <= 4,
    )
    assert sorted(row["doc_id"] for row in deduped) == sorted(set(roots.values()))

    deduped_by_id = {row["doc_id"]: row for row in deduped}
    expected_words = deduplicate_spans((row["doc_id"], row["text"]) for row in deduped)
    assert {row["doc_id"]: words(row["text"]) for row in trimmed} == {
        doc_id: doc_words
        for doc_id, doc_words in expected_words
        if doc_words or not words(deduped_by_id[doc_id]["text"])
    }
    for row in trimmed:
        is_unchanged = words(row["text"]) == words(deduped_by_id[row["doc_id"]]["text"])
        assert (
            row == deduped_by_id[row["doc_id"]]
            if is_unchanged
            else row["n_chars"] == len(row["text"])
        )

    assert all(row in trimmed for row in mixed)
    assert (
        0.7
        < sum(len(words(row["text"])) for row in mixed)
        / sum(len(words(row["text"])) for row in trimmed)
        <= 0.8
    )
    assert sorted(row["doc_id"] for row in packed if row["piece"] == 0) == sorted(
        {row["doc_id"] for row in mixed}
    )
    assert all(len(row["ids"]) == 4 * row["length"] for row in packed)


def test_empty_input(spark, sample_dir, tmp_path):
    assert (
        run_pipeline_stages(
            spark,
            sample_dir,
            tmp_path,
            pq.read_table(f"{sample_dir}/documents.parquet")[:0],
        )
        == [[]] * 5
    )
