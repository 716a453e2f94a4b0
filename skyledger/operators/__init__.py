"""DataFrame to DataFrame operators: ranking, aggregation, trips, graphs, sketches, models."""
