"""Jobs that compose operators to read the stored state and publish its next version."""
