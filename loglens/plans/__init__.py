"""Named queries and jobs, each a function of ``(spark, tables)`` or of explicit inputs."""
