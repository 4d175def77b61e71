"""Record linkage for dimension rows that have different keys but refer to the same person."""
