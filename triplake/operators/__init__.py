"""DataFrame -> DataFrame transforms. Each works on a batch or a streaming
DataFrame alike, so the ingest and the live reports reuse them."""
