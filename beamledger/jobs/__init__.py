"""Runnable jobs: each reads from a workspace, applies plans, and writes outputs and stores back to it."""
