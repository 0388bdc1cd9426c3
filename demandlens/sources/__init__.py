"""Readers and writers: explicit-schema tables, CSV, JDBC and model stores."""
