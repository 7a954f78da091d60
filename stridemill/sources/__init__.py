"""Readers and writers: tables, CSV files, scoring requests, stored models and result sets."""
