"""Readers: stored tables, uploaded CSV rows, Turtle manifests and N-Triples vocabularies."""
