"""Readers and writers for tables with explicit schemas, Kafka records, JSON Lines and idempotent outputs."""
