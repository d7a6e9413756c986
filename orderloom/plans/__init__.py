"""End-to-end batch jobs that validate, build, quarantine and publish to a store."""
