"""Preparation of large text corpora for training: filtering, deduplication, decontamination, scans, sharding and encoding."""
