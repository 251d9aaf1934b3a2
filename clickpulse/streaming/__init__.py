"""Structured Streaming forms of the jobs: same operators, with watermarks, state and checkpoints."""
