"""Readers and writers for attendance and summary tables."""
