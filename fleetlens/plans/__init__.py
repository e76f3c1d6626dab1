"""End-to-end flows: stage tables wired together, one job per result table."""
