"""Batch jobs that read and write stored tables: loads, deliveries, reports and SQL scripts."""
