"""Distributed building blocks: ordered dedup, exact global index, consecutive pairs, sampling."""
