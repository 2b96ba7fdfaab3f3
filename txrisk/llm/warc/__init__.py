"""Web archives (WARC, ISO 28500): a writer with revisit deduplication and a reader that tolerates corrupt files."""
