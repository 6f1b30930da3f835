"""Readers and writers for the landing zone, the staging area and the Bronze, Silver and Gold layers."""
