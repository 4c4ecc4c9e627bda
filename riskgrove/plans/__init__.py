"""End-to-end jobs that combine operators and storage and are safe to restart."""
