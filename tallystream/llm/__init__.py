"""Preparing a text corpus for training language models."""
