"""Multi-step jobs over a file store: register, discover, validate and sync."""
