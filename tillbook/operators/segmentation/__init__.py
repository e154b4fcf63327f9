"""Store profiling, clustering, cluster evaluation and segment recommendations."""
