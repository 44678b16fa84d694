"""Models that help planners maintain the planning inputs."""
