"""Spark jobs that turn code-hosting API responses into repository health features."""
