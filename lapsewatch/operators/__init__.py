"""Table operators: selection, digests, state changes, lookups, checks, intake."""
