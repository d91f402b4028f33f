"""Runtime utilities shared by all jobs: session configuration, file system access and scratch storage."""
