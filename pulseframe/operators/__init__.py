"""DataFrame-to-DataFrame operators: normalising, deduplicating, filtering, extracting, checking."""
