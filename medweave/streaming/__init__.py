"""streaming of medweave."""
