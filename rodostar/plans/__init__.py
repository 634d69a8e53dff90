"""Jobs that chain the operators: cleansing runs, the mart build, reports, and named queries."""
