"""Readers for input tables, workbooks, word list files and word vector files."""
