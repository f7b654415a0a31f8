"""Preparation of text and web data for training language models."""
