"""Ready-made reports and jobs, each a function of a session and its inputs."""
