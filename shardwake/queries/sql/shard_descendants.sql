SELECT stream_arn, unnest(ancestors) AS shard_id, tree.shard_id AS descendant_id,
    (depth + 1 - generate_subscripts(ancestors, 1))::INT AS distance, is_open AS descendant_open
FROM tree
