"""DataFrame-to-DataFrame operators: decoding, metadata, merges and trades."""
