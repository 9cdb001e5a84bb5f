SELECT stream_arn, shard_id, observed_at AS discovered_at, parent_shard_id,
    observed_at = (SELECT min(observed_at) FROM stream_descriptions d WHERE d.stream_arn = e.stream_arn) AS at_start,
    (SELECT count(*) FROM records r WHERE r.stream_arn = e.stream_arn AND r.shard_id = e.shard_id) AS n_records
FROM entries e
QUALIFY row_number() OVER (PARTITION BY stream_arn, shard_id ORDER BY observed_at) = 1
