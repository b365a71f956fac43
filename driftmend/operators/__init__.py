"""DataFrame transformations for comparison, profiling, report analysis and repair."""
