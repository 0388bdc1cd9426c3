"""Incremental maintenance of the monthly panel and of current demand releases."""
