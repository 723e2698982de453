"""plans of medweave."""
