from collections import defaultdict
from pumpcast.plans import datasets
from tests.brute_force import read_archived_windows
from tests.compare import rows


def get_window_orders(batches_df, batch_size=64):
    """Return the window IDs for each context length, split and epoch, ordered by batch and slot."""
    result = defaultdict(list)
    assignments = rows(
        batches_df,
        "context_len",
        "split_name",
        "epoch_no",
        "batch_no",
        "slot_no",
        "window_id",
    )
    for *key, batch_no, slot_no, window_id in assignments:
        assert (batch_no, slot_no) == divmod(len(result[tuple(key)]), batch_size)
        result[tuple(key)].append(window_id)
    return result


def test_only_train_split_is_shuffled_each_epoch(spark, data_dir):
    window_orders = get_window_orders(datasets.assign_batches(spark, data_dir))
    for context_len in (30, 60, 120):
        for split in ("train", "val", "test"):
            sorted_ids = sorted(
                window["window_id"]
                for window in read_archived_windows(data_dir, context_len, split)
            )
            epoch_orders = [
                window_orders[context_len, split, epoch_no] for epoch_no in (1, 2, 3)
            ]
            assert [
                sorted(order) if split == "train" else order for order in epoch_orders
            ] == [sorted_ids] * 3
            if split == "train" and len(sorted_ids) >= 20:
                assert len({tuple(order) for order in [sorted_ids, *epoch_orders]}) == 4
