"""DuckDB SQL equivalents of the loss curve queries. Early stopping and reduce-on-plateau are replayed per epoch."""

EPOCH_LOSSES = """
SELECT run_id, epoch_no, coalesce(sum(batch_size) FILTER (phase = 'train'), 0)::BIGINT AS n_train,
    coalesce(sum(batch_size) FILTER (phase = 'val'), 0)::BIGINT AS n_val,
    sum(loss * batch_size) FILTER (phase = 'train') / n_train AS train_mae,
    sum(loss * batch_size) FILTER (phase = 'val') / n_val AS val_mae
FROM (SELECT DISTINCT * FROM batch_losses) GROUP BY run_id, epoch_no"""

MERGE_RUN_HISTORY = f"""
WITH history AS (
    SELECT DISTINCT run_id, epoch_no, train_mae, val_mae, epoch_seconds FROM epoch_log
    UNION ALL
    SELECT run_id, epoch_no, train_mae, val_mae, NULL
    FROM ({EPOCH_LOSSES}) ANTI JOIN epoch_log USING (run_id, epoch_no))
SELECT run_id, count(*) AS n_epochs, max(epoch_no) AS last_epoch, last(train_mae ORDER BY epoch_no) AS last_train_mae,
    last(val_mae ORDER BY epoch_no) AS last_val_mae, avg(epoch_seconds) AS mean_epoch_seconds
FROM history GROUP BY run_id"""

_EPOCHS_CTE = """
epochs AS (
    SELECT run_id, epoch_no, if(isfinite(val_mae), val_mae, 'inf'::DOUBLE) AS loss,
        row_number() OVER (PARTITION BY run_id ORDER BY epoch_no) AS place
    FROM (SELECT DISTINCT run_id, epoch_no, val_mae FROM epoch_log))"""

SELECT_BEST_EPOCH = f"""
WITH RECURSIVE {_EPOCHS_CTE},
walk(run_id, place, epoch_no, best_epoch, best, n_failed) AS (
    SELECT DISTINCT run_id, 0::BIGINT, NULL::INTEGER, NULL::INTEGER, 'inf'::DOUBLE, 0 FROM epochs
    UNION ALL
    SELECT e.run_id, e.place, e.epoch_no, if(loss < best, e.epoch_no, best_epoch), least(loss, best),
        if(loss < best, 0, n_failed + 1)
    FROM walk w JOIN epochs e ON e.run_id = w.run_id AND e.place = w.place + 1 WHERE n_failed < 7),
lengths AS (SELECT run_id, count(*) AS n_epochs FROM epochs GROUP BY run_id)
SELECT run_id, best_epoch, CASE WHEN isfinite(best) THEN best END AS best_val_mae,
    CASE WHEN n_failed = 7 THEN epoch_no END AS stop_epoch, n_epochs - place AS n_epochs_after
FROM walk JOIN lengths USING (run_id) QUALIFY place = max(place) OVER (PARTITION BY run_id)"""

PLATEAU_SCHEDULE = f"""
WITH RECURSIVE {_EPOCHS_CTE},
walk(run_id, place, epoch_no, rate, best, n_stalled) AS (
    SELECT DISTINCT run_id, 0::BIGINT, NULL::INTEGER, 1e-4::DOUBLE, 'inf'::DOUBLE, 0 FROM epochs
    UNION ALL
    SELECT e.run_id, e.place, e.epoch_no, if(n_stalled = 4, greatest(rate * 0.1, 1e-8), rate),
        if(loss < best * (1 - 1e-4), loss, best), if(loss < best * (1 - 1e-4), 0, n_stalled % 4 + 1)
    FROM walk w JOIN epochs e ON e.run_id = w.run_id AND e.place = w.place + 1)
SELECT run_id, epoch_no, rate AS learning_rate, n_stalled = 4 AS is_plateau FROM walk WHERE place > 0"""

LOSS_CURVES = """
SELECT variant_name, context_len, epoch_no, count(*) AS n_runs, avg(train_mae) AS mean_train_mae,
    avg(val_mae) AS mean_val_mae, min(val_mae) AS min_val_mae, max(val_mae) AS max_val_mae
FROM (SELECT DISTINCT run_id, epoch_no, train_mae, val_mae FROM epoch_log) JOIN training_runs USING (run_id)
WHERE isfinite(train_mae) AND isfinite(val_mae) GROUP BY 1, 2, 3"""
