"""Readers and writers for landing folders, lake tables, the serving database and JSON documents."""
