"""sources of medweave."""
