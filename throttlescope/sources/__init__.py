"""Readers and writers: archives, logs, CSV batches, lookup files, exports and the store."""
