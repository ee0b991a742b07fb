"""Multi-step batch jobs that read from storage and publish their results together."""
