"""End-to-end jobs: each reads the landing folder and returns (and where needed writes) a result table."""
