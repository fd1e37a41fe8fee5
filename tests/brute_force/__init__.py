"""Brute-force reference implementations that compute each query's expected result in plain Python.

This package does not import the library. Each query function takes an ``InputTables`` and returns a list of dicts.
"""
