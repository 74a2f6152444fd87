"""Test helpers: small tables, image files, reference implementations and result comparisons."""
