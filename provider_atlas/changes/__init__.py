"""Incremental merges and change tracking for weekly updates and deactivation notices."""
