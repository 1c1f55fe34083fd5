"""Readers and writers: landed tables, raw API payloads, request planning and the feature store."""
