"""Readers and writers for shared storage, JSON reports, CSV dumps and MySQL-compatible servers."""
