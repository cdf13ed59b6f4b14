"""Read source deliveries and persist tables and reports on any Hadoop-compatible file system."""
