"""DataFrame -> DataFrame steps shared by batch jobs and streaming queries."""
