SELECT reader_id, checkpoint_key, anchor_id AS shard_id, coalesce(n_holding, 0)::INT AS n_holding
FROM valid_readers LEFT JOIN anchors USING (reader_id)
WHERE checkpoint_key IS NOT NULL
