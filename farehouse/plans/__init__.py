"""DataFrame definitions of the staging and mart tables. This package does not write any tables."""
