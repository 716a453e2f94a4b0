"""Readers and writers: the flight message feed, flight text and CSV files,
key-value and ranking text, packed score exports and published tables."""
