"""The hotel model: stages, reports and jobs."""
