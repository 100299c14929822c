"""Geographic routing analytics on Spark.

Assigns IPv4 and IPv6 networks to the nearest mirror site, matches request logs
to networks by longest prefix, builds weighted failover pools, judges mirror
freshness and health from probe logs, and reports coverage and traffic.
Every job is a DataFrame plan; streams use Structured Streaming.
"""
