SELECT stream_arn, shard_id, coalesce(ancestors[1], shard_id) AS root_shard_id, depth AS n_ancestors,
    coalesce(array_to_string(ancestors, ','), '') AS ancestor_ids
FROM tree
