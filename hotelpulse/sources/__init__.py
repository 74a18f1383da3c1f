"""Sources: stored request tables, dimensions and message envelopes."""
