"""File and table sources, and decoders for each supported file format."""
