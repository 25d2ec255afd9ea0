"""Jobs that create, copy, cluster or encrypt stored tables."""
