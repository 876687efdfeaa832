"""DataFrame operators: conforming, merging, profiling, rankings and reports."""
