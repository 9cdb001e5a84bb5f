SELECT stream_arn, shard_id, depth,
    if(depth IS NULL, NULL, row_number() OVER (PARTITION BY stream_arn ORDER BY depth NULLS LAST, shard_id))::INT
        AS shard_rank
FROM listed LEFT JOIN tree USING (stream_arn, shard_id)
