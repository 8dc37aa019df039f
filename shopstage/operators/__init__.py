"""DataFrame operators the staging jobs are composed of."""
