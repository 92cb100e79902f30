"""Path-based batch jobs: the five stages, the end-to-end pipeline and table maintenance."""
