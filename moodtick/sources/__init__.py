"""Readers and writers: raw posts and quotes, the company dimension, stored tables."""
