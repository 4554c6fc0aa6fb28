"""DataFrame operators of the report: joins, flags, statistics, ordering and summaries."""
