"""Extract readers, table storage and exports for any Hadoop-compatible file system."""
