"""End-to-end jobs that read inputs and write files or stored tables. Each returns its result."""
