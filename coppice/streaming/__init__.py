"""Incremental jobs that process all data that has arrived since their last run, then stop."""
