"""Readers and writers: tables, CSV files, JSON requests, output folders and stored models."""
