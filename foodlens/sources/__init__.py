"""Readers and writers: named tables, listing CSV folders, index tables, topic folders, pages."""
