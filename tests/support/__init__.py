"""Unoptimised reference implementations and builders for small edge-case test inputs."""
