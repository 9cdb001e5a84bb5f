"""Read plans: the shards each reader needs and its starting position in each."""
