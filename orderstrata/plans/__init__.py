"""Physical-plan helpers and the end-to-end jobs built from the operators."""
