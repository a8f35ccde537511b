"""DataFrame-to-DataFrame operators: ranking, keyed upsert, dense identity values."""
