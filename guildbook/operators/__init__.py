"""DataFrame transformations. Operators never modify stored tables; ``guildbook.jobs`` does that."""
