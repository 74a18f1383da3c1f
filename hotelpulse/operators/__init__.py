"""DataFrame operators: enrichment joins, metric aggregates, archive rollups."""
