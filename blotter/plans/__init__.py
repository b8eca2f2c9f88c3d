"""Data models, build and maintenance jobs, and analytics for the incident warehouse."""
