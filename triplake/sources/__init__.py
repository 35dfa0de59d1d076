"""Readers and writers: the bronze CSV folder, the ride event transport
(Kafka or a topic folder), and the silver and gold Parquet layers."""
