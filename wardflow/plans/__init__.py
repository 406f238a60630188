"""Batch jobs that build, maintain, audit and serve the silver table and the gold star schema."""
