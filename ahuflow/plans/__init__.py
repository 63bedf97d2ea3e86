"""End-to-end jobs: each composes operators into one Spark plan over the input tables."""
