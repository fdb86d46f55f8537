"""Jobs on raw text exports: profiling, validation, loading, merging and sharding."""
