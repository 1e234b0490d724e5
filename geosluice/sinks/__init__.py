"""Write tables as JSON Lines or Parquet and publish them atomically."""
