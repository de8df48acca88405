"""End-to-end jobs run by the CLI, reading from input paths and writing to output paths."""
