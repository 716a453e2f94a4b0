"""skyledger: flight on-time analytics on Spark DataFrames and Structured Streaming.

The package ranks the busiest airports and the most punctual carriers, finds the
best carriers and destinations per airport and the best carriers per route,
describes how traffic is spread over airports, searches two-leg trips with the
least delay, and publishes results as text exports, lookup tables and live
leaderboards.  Every job is a lazy DataFrame plan; Catalyst and adaptive query
execution choose the physical strategy.
"""

__all__ = ["schema", "config"]
