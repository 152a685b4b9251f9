"""Readers for the raw exports, the dBASE range-file decoder and CSV export."""
