"""Readers and writers: landing-folder text, stored layers, commit logs."""
