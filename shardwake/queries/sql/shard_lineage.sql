SELECT s.stream_arn, s.shard_id, p.shard_id AS listed_parent_id, p.shard_id IS NULL AS is_root, s.is_open,
    (SELECT count(*) FROM listed c WHERE c.stream_arn = s.stream_arn AND c.parent_shard_id = s.shard_id)::INT
        AS n_children
FROM listed s LEFT JOIN listed p ON p.stream_arn = s.stream_arn AND p.shard_id = s.parent_shard_id
