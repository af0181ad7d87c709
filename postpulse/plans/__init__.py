"""End-to-end jobs, and the table-level entry points built on them."""
