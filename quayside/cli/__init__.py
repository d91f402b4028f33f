"""Command-line interface with one command for each job, report and stream."""
