"""Test helpers: synthetic data lakes, brute-force reference implementations of the jobs, and comparison utilities."""
