"""Column-level helpers: payload decoding, JSON parsing and URL handling."""
