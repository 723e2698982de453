"""operators of medweave."""
