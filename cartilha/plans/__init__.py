"""The lake's batch jobs and analyses, composed from the operators and sources."""
