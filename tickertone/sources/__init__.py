"""Readers and writers: declared schemas, landed files, provider payloads and stored tables."""
