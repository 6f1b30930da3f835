"""What jobs need from the cluster: a session, shared storage, input sizes and concurrent submission."""
