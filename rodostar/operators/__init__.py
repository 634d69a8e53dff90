"""DataFrame-to-DataFrame operators: cleansing, mart, star slicing, analytics, profiling."""
