"""Query plans: each function takes (spark, root) and returns a DataFrame.

``root`` is the folder that holds the input tables (``gps_feed``,
``gps_records``, ``topic_messages``, ``route_shapes``, ``line_requests``),
one Parquet dataset each.  Where a plan has a DuckDB statement stating what
it returns, the statement sits beside the plan as a constant ending in
``_SQL``; it reads the same tables as views under their names.
"""
