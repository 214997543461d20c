"""Whole jobs: pricing runs, uploads, loads, report merges and the named jobs."""
