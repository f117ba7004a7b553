"""DuckDB SQL equivalents of the stored model validation and checksum queries."""

CHECK_STORED_MODELS = """
WITH sizes AS (SELECT *, d_model AS d, coalesce(len(pca_loadings), if(uses_iob, 5, 4)) AS c FROM stored_models),
required AS (
    SELECT model_id, unnest(['embed.weight', 'embed.bias', 'head.weight', 'head.bias']) AS tensor_name,
        unnest([[d, c], [d], [1, d], [1]]) AS shape
    FROM sizes
    UNION ALL
    SELECT model_id, 'layers.' || n || '.' || unnest([
            'qkv.weight', 'qkv.bias', 'out.weight', 'out.bias', 'ff1.weight', 'ff1.bias', 'ff2.weight', 'ff2.bias',
            'norm1.weight', 'norm1.bias', 'norm2.weight', 'norm2.bias']),
        unnest([[3 * d, d], [3 * d], [d, d], [d], [d_ff, d], [d_ff], [d, d_ff], [d], [d], [d], [d], [d]])
    FROM (SELECT *, unnest(range(n_layers)) AS n FROM sizes)),
counts AS (
    SELECT model_id, count(dims) AS n_tensors, coalesce(sum(len(cells)), 0)::BIGINT AS n_parameters,
        count(*) FILTER (dims IS NULL) AS n_missing, count(*) FILTER (shape IS NULL) AS n_surplus,
        count(*) FILTER (dims <> shape OR len(cells) <> list_product(shape)) AS n_misshaped,
        count(*) FILTER (len(list_filter(cells, lambda v: v IS NULL OR NOT isfinite(v))) > 0) AS n_not_finite
    FROM required FULL JOIN model_weights USING (model_id, tensor_name) GROUP BY model_id)
SELECT counts.*, n_missing + n_surplus + n_misshaped + n_not_finite = 0 AND d_model % n_heads = 0 AS is_loadable
FROM counts JOIN stored_models USING (model_id)"""

PUBLISH_MODELS = """
WITH released AS (SELECT * FROM stored_models WHERE is_released),
arrays AS (
    SELECT model_id, tensor_name AS array_name, dims, cells::DOUBLE[] AS cells
    FROM model_weights JOIN released USING (model_id)
    UNION ALL SELECT model_id, 'x_mean', [len(x_mean)], x_mean FROM released
    UNION ALL SELECT model_id, 'x_scale', [len(x_scale)], x_scale FROM released
    UNION ALL SELECT model_id, 'y_mean', [1], [y_mean] FROM released
    UNION ALL SELECT model_id, 'y_scale', [1], [y_scale] FROM released
    UNION ALL SELECT model_id, 'pca_center', [len(pca_center)], pca_center FROM released
    UNION ALL SELECT model_id, 'pca_loadings', [len(pca_loadings), len(pca_loadings[1])], flatten(pca_loadings)
    FROM released)
SELECT model_id, array_name, dims::INTEGER[] AS dims,
    list_sum(list_transform(cells, lambda v, i: i * abs(v))) AS checksum
FROM arrays WHERE cells IS NOT NULL"""
