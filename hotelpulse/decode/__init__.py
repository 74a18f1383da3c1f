"""Decoding of binary queue messages into typed request rows."""
