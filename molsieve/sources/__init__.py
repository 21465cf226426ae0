"""Readers that turn files and tables into typed DataFrames."""
