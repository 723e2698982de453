"""functions of medweave."""
