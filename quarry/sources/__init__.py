"""Readers: table folders, the sales service (recorded or live), the sales zones and Avro schemas."""
